-- include: _projects.sql
-- Catalog snapshot rows of every search date for discovered projects, and the current ones.
sc_rows AS (
  SELECT CASE WHEN searchResultType = 2 THEN 'TAG_TEMPLATE' ELSE 'ENTRY_GROUP' END AS resourceType,
         relativeResourceName AS n, searchDate, isPublic, transferred
  FROM source_catalog WHERE searchResultType IN (2, 3)
),
sc_parsed AS (
  SELECT *,
         CASE WHEN resourceType = 'TAG_TEMPLATE'
              THEN '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)'
              ELSE '^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)' END AS pat
  FROM sc_rows
),
sc_ok AS (
  SELECT resourceType, searchDate, isPublic, transferred,
         regexp_extract(n, pat, 1) AS p, regexp_extract(n, pat, 2) AS l,
         regexp_extract(n, pat, 3) AS rid
  FROM sc_parsed WHERE regexp_matches(n, pat)
),
snapshots AS (
  SELECT DISTINCT resourceType,
         'projects/' || p || '/locations/' || l || '/'
           || CASE WHEN resourceType = 'TAG_TEMPLATE' THEN 'tagTemplates' ELSE 'entryGroups' END
           || '/' || rid AS resourceName,
         p AS projectId, l AS location, rid AS resourceId,
         CASE WHEN transferred THEN 'DATAPLEX' ELSE 'DATA_CATALOG' END AS managingSystem,
         CASE WHEN resourceType = 'TAG_TEMPLATE' THEN isPublic END AS isPubliclyReadable,
         searchDate AS createdAt
  FROM sc_ok WHERE p IN (SELECT projectId FROM projects)
),
current_snapshot AS (
  SELECT s.* FROM snapshots s
  JOIN (SELECT resourceType, max(createdAt) AS d FROM snapshots
        WHERE createdAt <= DATE '2026-12-31' GROUP BY resourceType) m
    ON s.resourceType = m.resourceType AND s.createdAt = m.d
),
