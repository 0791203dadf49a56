-- include: _scoped_views.sql
-- Transfer and clean-up work lists of the default scope, addressed by source names.
work_rows AS (
  SELECT 'ENTRY_GROUP' AS resourceType, 'EntryGroup' AS wire, dataCatalogResourceName AS resourceName,
         managingSystem, '^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)' AS pat
  FROM groups_in_scope
  UNION ALL
  SELECT 'TAG_TEMPLATE', 'TagTemplate', dataCatalogResourceName, managingSystem,
         '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)'
  FROM templates_in_scope
),
work_items AS (
  SELECT DISTINCT resourceType, resourceName, managingSystem,
         regexp_extract(resourceName, pat, 1) AS projectId,
         regexp_extract(resourceName, pat, 2) AS location,
         regexp_extract(resourceName, pat, 3) AS resourceId,
         CAST(json_object('resource_type', wire,
                          'resource', json_object('project_id', regexp_extract(resourceName, pat, 1),
                                                  'location', regexp_extract(resourceName, pat, 2),
                                                  'resource_name', regexp_extract(resourceName, pat, 3)))
              AS VARCHAR) AS workItem
  FROM work_rows WHERE regexp_matches(resourceName, pat)
),
