-- include: _snapshots.sql
WITH r AS (SELECT DISTINCT resourceType, projectId, location, resourceId FROM current_snapshot),
cands AS (
  SELECT CASE WHEN resourceType = 'TAG_TEMPLATE'
              THEN 'projects/' || projectId || '/locations/global/aspectTypes/' || resourceId
              ELSE 'projects/' || projectId || '/locations/' || location || '/entryGroups/' || resourceId END AS n
  FROM r
  UNION ALL
  SELECT CASE WHEN resourceType = 'TAG_TEMPLATE'
              THEN 'projects/' || projectId || '/locations/global/aspectTypes/' || resourceId || '_' || location
              ELSE 'projects/' || projectId || '/locations/' || location || '/entryGroups/' || resourceId || '_' || location END
  FROM r
)
SELECT name, max(resourceKind) AS resourceKind, max(transferStatus) AS transferStatus
FROM target_catalog
WHERE name NOT IN (SELECT dataplexResourceName FROM name_mappings)
  AND name NOT IN (SELECT n FROM cands)
GROUP BY name
