-- include: _snapshots.sql
-- include: _attributed.sql
WITH r AS (SELECT DISTINCT resourceType, resourceName FROM current_snapshot),
u AS (
  SELECT parentType, parentName, count(*) AS checks, count(DISTINCT principal) AS principals
  FROM attributed WHERE parentName IS NOT NULL GROUP BY ALL
)
SELECT r.resourceType, r.resourceName, coalesce(u.checks, 0) AS checks,
       coalesce(u.principals, 0) AS principals
FROM r LEFT JOIN u ON r.resourceType = u.parentType AND r.resourceName = u.parentName
