-- include: _scoped_views.sql
WITH n AS (
  SELECT *, CASE WHEN managingSystem = 'DATA_CATALOG' THEN dataCatalogResourceName
                 ELSE dataplexResourceName END AS chosen
  FROM templates_in_scope
)
SELECT dataCatalogResourceName, dataplexResourceName, managingSystem, isPubliclyReadable,
       regexp_extract(chosen, '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)', 1) AS projectId,
       regexp_extract(chosen, '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)', 2) AS location,
       regexp_extract(chosen, '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)', 3) AS tagTemplateId
FROM n WHERE regexp_matches(chosen, '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)')
