WITH pats AS (
  SELECT *, CASE WHEN searchResultType = 2
                 THEN '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)'
                 WHEN searchResultType = 3
                 THEN '^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)' END AS pat
  FROM source_catalog
), per_date AS (
  SELECT searchDate, count(*) AS rows,
         count(*) FILTER (WHERE pat IS NOT NULL AND NOT regexp_matches(relativeResourceName, pat))
           AS malformed
  FROM pats GROUP BY searchDate
), distinct_rows AS (
  SELECT searchDate, count(*) AS distinctRows FROM (SELECT DISTINCT * FROM source_catalog)
  GROUP BY searchDate
), repeated AS (
  SELECT searchDate, count(*) FILTER (WHERE n > 1) AS repeatedNames
  FROM (SELECT searchDate, relativeResourceName, count(*) AS n FROM source_catalog GROUP BY ALL)
  GROUP BY searchDate
)
SELECT p.searchDate, p.rows, d.distinctRows, r.repeatedNames, p.malformed,
       p.searchDate > DATE '2026-12-31' AS future
FROM per_date p JOIN distinct_rows d USING (searchDate) JOIN repeated r USING (searchDate)
