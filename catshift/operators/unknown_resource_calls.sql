-- include: _snapshots.sql
-- include: _attributed.sql
SELECT resourceName, count(*) AS checks, count(DISTINCT principal) AS principals
FROM attributed
WHERE parentName IS NULL OR parentName NOT IN (SELECT resourceName FROM snapshots)
GROUP BY resourceName
