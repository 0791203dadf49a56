-- include: _snapshots.sql
WITH t AS (
  SELECT DISTINCT projectId, resourceId, location, resourceName, isPubliclyReadable
  FROM current_snapshot WHERE resourceType = 'TAG_TEMPLATE'
), per_loc AS (
  SELECT projectId, resourceId, location, count(*) FILTER (WHERE isPubliclyReadable) AS pub
  FROM t GROUP BY ALL
)
SELECT projectId, resourceId,
       'projects/' || projectId || '/locations/global/aspectTypes/' || resourceId AS targetName,
       list_sort(list(location)) AS locations, CAST(sum(pub) AS BIGINT) AS publicCount
FROM per_loc GROUP BY projectId, resourceId HAVING count(*) >= 2
