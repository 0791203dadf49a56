WITH names AS (
  SELECT DISTINCT CASE WHEN searchResultType = 2 THEN 'TAG_TEMPLATE' ELSE 'ENTRY_GROUP' END
           AS resourceType, relativeResourceName AS resourceName
  FROM source_catalog WHERE searchResultType IN (2, 3)
), pats AS (
  SELECT *, CASE WHEN resourceType = 'TAG_TEMPLATE'
                 THEN '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)'
                 ELSE '^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)' END AS pat
  FROM names
)
SELECT resourceType, resourceName,
       CASE WHEN coalesce(regexp_matches(resourceName, pat), false) THEN regexp_extract(resourceName, pat, 1) END AS projectId,
       CASE WHEN coalesce(regexp_matches(resourceName, pat), false) THEN regexp_extract(resourceName, pat, 2) END AS location,
       CASE WHEN coalesce(regexp_matches(resourceName, pat), false) THEN regexp_extract(resourceName, pat, 3) END AS resourceId,
       coalesce(regexp_matches(resourceName, pat), false) AS ok
FROM pats
