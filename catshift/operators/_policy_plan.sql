-- include: _scoped_views.sql
-- The policy reads of the default scope: each mapped resource from its managing system.
policy_plan AS (
  SELECT DISTINCT 'ENTRY_GROUP' AS resourceType,
         CASE WHEN managingSystem = 'DATA_CATALOG' THEN dataCatalogResourceName
              ELSE dataplexResourceName END AS resourceName,
         managingSystem AS system
  FROM groups_in_scope
  WHERE regexp_matches(CASE WHEN managingSystem = 'DATA_CATALOG' THEN dataCatalogResourceName
                            ELSE dataplexResourceName END,
                       '^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)')
  UNION
  SELECT DISTINCT 'TAG_TEMPLATE',
         CASE WHEN managingSystem = 'DATA_CATALOG' THEN dataCatalogResourceName
              ELSE dataplexResourceName END,
         managingSystem
  FROM templates_in_scope
  WHERE regexp_matches(CASE WHEN managingSystem = 'DATA_CATALOG' THEN dataCatalogResourceName
                            ELSE dataplexResourceName END,
                       '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)')
),
