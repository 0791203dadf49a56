-- include: _snapshots.sql
-- include: _attributed.sql
WITH r AS (SELECT DISTINCT resourceType, resourceName FROM current_snapshot),
u AS (
  SELECT parentType, parentName, max(ts) AS lastUsed,
         count(*) FILTER (WHERE day >= DATE '2026-12-31' - INTERVAL 30 DAY) AS recent
  FROM attributed WHERE parentName IS NOT NULL AND day <= DATE '2026-12-31' GROUP BY ALL
)
SELECT r.resourceType, r.resourceName, u.lastUsed
FROM r LEFT JOIN u ON r.resourceType = u.parentType AND r.resourceName = u.parentName
WHERE coalesce(u.recent, 0) = 0
