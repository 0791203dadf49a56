-- include: _policy_diff.sql
WITH per AS (
  SELECT member, resourceName, count(*) FILTER (WHERE change = 'LOST') AS lost,
         count(*) FILTER (WHERE change <> 'LOST') AS other
  FROM diff GROUP BY member, resourceName
)
SELECT member, count(*) FILTER (WHERE lost > 0 AND other = 0) AS resourcesLost,
       CAST(sum(lost) AS BIGINT) AS lostGrants
FROM per GROUP BY member HAVING count(*) FILTER (WHERE lost > 0 AND other = 0) > 0
