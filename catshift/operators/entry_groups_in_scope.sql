-- include: _scoped_views.sql
WITH n AS (
  SELECT *, CASE WHEN managingSystem = 'DATA_CATALOG' THEN dataCatalogResourceName
                 ELSE dataplexResourceName END AS chosen
  FROM groups_in_scope
), pat AS (SELECT '^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)' AS p)
SELECT dataCatalogResourceName, dataplexResourceName, managingSystem,
       regexp_extract(chosen, (SELECT p FROM pat), 1) AS projectId,
       regexp_extract(chosen, (SELECT p FROM pat), 2) AS location,
       regexp_extract(chosen, (SELECT p FROM pat), 3) AS entryGroupId
FROM n WHERE regexp_matches(chosen, '^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)')
