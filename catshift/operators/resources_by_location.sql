-- include: _snapshots.sql
SELECT resourceType, location, managingSystem, count(DISTINCT resourceName) AS resources,
       count(DISTINCT projectId) AS projects
FROM current_snapshot GROUP BY ALL
