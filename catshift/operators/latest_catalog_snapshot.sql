WITH kinds(resourceType, t) AS (VALUES ('ENTRY_GROUP', 3), ('TAG_TEMPLATE', 2)),
latest AS (
  SELECT searchResultType AS t, max(searchDate) AS d FROM source_catalog
  WHERE searchResultType IN (2, 3) AND searchDate <= DATE '2026-12-31' GROUP BY searchResultType
)
SELECT k.resourceType, l.d AS snapshotDate,
       (SELECT count(*) FROM source_catalog s WHERE s.searchResultType = k.t AND s.searchDate = l.d)
         AS rowCount
FROM kinds k LEFT JOIN latest l ON k.t = l.t
