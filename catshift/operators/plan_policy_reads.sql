-- include: _scoped_views.sql
WITH rows AS (
  SELECT 'ENTRY_GROUP' AS resourceType, 'EntryGroup' AS wire, managingSystem AS system,
         CASE WHEN managingSystem = 'DATA_CATALOG' THEN dataCatalogResourceName
              ELSE dataplexResourceName END AS chosen,
         '^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)' AS pat
  FROM groups_in_scope
  UNION ALL
  SELECT 'TAG_TEMPLATE', 'TagTemplate', managingSystem,
         CASE WHEN managingSystem = 'DATA_CATALOG' THEN dataCatalogResourceName
              ELSE dataplexResourceName END,
         '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)'
  FROM templates_in_scope
)
SELECT DISTINCT resourceType, chosen AS resourceName, system,
       CAST(json_object('resource_type', wire, 'created_at', '2026-12-31',
                        'resource', json_object('project_id', regexp_extract(chosen, pat, 1),
                                                'location', regexp_extract(chosen, pat, 2),
                                                'resource_name', regexp_extract(chosen, pat, 3),
                                                'system', system)) AS VARCHAR) AS workItem
FROM rows WHERE regexp_matches(chosen, pat)
