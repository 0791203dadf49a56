-- include: _snapshots.sql
WITH dates AS (
  SELECT searchDate AS d, row_number() OVER (ORDER BY searchDate) AS n, lead(searchDate) OVER (ORDER BY searchDate) AS after
  FROM (SELECT DISTINCT searchDate FROM source_catalog WHERE searchDate <= DATE '2026-12-31')
), states AS (
  SELECT DISTINCT resourceType, resourceName, managingSystem, isPubliclyReadable, d, n, after
  FROM snapshots JOIN dates ON createdAt = d
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY resourceType, resourceName, managingSystem, isPubliclyReadable
                                   ORDER BY n) AS run
  FROM states
)
SELECT resourceType, resourceName, managingSystem, isPubliclyReadable, min(d) AS validFrom,
       nullif(max(after), DATE '9999-01-01') AS validTo
FROM (SELECT * REPLACE (coalesce(after, DATE '9999-01-01') AS after) FROM runs)
GROUP BY resourceType, resourceName, managingSystem, isPubliclyReadable, run
