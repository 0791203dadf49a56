-- include: _snapshots.sql
-- include: _attributed.sql
WITH moved AS (
  SELECT resourceType, resourceName, min(createdAt) AS transferDate FROM snapshots
  WHERE createdAt <= DATE '2026-12-31' AND managingSystem = 'DATAPLEX' GROUP BY ALL
)
SELECT m.resourceType, m.resourceName, a.principal, count(*) AS checks, max(a.ts) AS lastCall
FROM attributed a JOIN moved m ON a.parentType = m.resourceType AND a.parentName = m.resourceName
WHERE a.principal IS NOT NULL AND a.day >= m.transferDate
GROUP BY ALL
