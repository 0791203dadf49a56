-- include: _snapshots.sql
WITH per AS (
  SELECT projectId, count(*) AS resources
  FROM (SELECT DISTINCT projectId, resourceType, resourceName, managingSystem FROM current_snapshot)
  GROUP BY projectId
)
SELECT p.projectId, p.projectNumber, per.resources,
       CASE WHEN NOT p.isDataplexApiEnabled AND len(p.ancestry) = 0 THEN 'BOTH'
            WHEN NOT p.isDataplexApiEnabled THEN 'TARGET_API_OFF' ELSE 'NO_ANCESTRY' END AS reason
FROM projects p JOIN per USING (projectId)
WHERE per.resources >= 1 AND (NOT p.isDataplexApiEnabled OR len(p.ancestry) = 0)
