-- include: _snapshots.sql
WITH r AS (SELECT DISTINCT resourceType, resourceName, projectId, location, resourceId
           FROM current_snapshot)
SELECT resourceType, resourceName, 1 AS rank,
       CASE WHEN resourceType = 'TAG_TEMPLATE'
            THEN 'projects/' || projectId || '/locations/global/aspectTypes/' || resourceId
            ELSE 'projects/' || projectId || '/locations/' || location || '/entryGroups/' || resourceId
       END AS candidateName FROM r
UNION ALL
SELECT resourceType, resourceName, 2 AS rank,
       CASE WHEN resourceType = 'TAG_TEMPLATE'
            THEN 'projects/' || projectId || '/locations/global/aspectTypes/' || resourceId || '_' || location
            ELSE 'projects/' || projectId || '/locations/' || location || '/entryGroups/' || resourceId || '_' || location
       END AS candidateName FROM r
