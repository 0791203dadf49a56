-- include: _views.sql
WITH u AS (
  SELECT DISTINCT resourceName, projectId, location, entryGroupId FROM groups_view
  WHERE dataplexResourceName IS NULL
    AND createdAt = (SELECT max(createdAt) FROM groups_view WHERE createdAt <= DATE '2026-12-31')
), c AS (
  SELECT resourceName, 1 AS rank,
         'projects/' || projectId || '/locations/' || location || '/entryGroups/' || entryGroupId AS cand
  FROM u
  UNION ALL
  SELECT resourceName, 2,
         'projects/' || projectId || '/locations/' || location || '/entryGroups/' || entryGroupId || '_' || location
  FROM u
)
SELECT resourceName AS dataCatalogResourceName, arg_min(cand, rank) AS dataplexResourceName
FROM c WHERE cand IN (SELECT name FROM target_catalog)
GROUP BY resourceName
