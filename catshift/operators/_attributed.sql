-- include: _landed.sql
-- Interactions with the group or template their resource name rolls up to.
attributed AS (
  SELECT i.*,
         CASE WHEN regexp_matches(resourceName, '^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)')
              THEN 'ENTRY_GROUP'
              WHEN regexp_matches(resourceName, '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)')
              THEN 'TAG_TEMPLATE' END AS parentType,
         CASE WHEN regexp_matches(resourceName, '^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)')
              THEN regexp_replace(resourceName, '^(projects/[^/]+/locations/[^/]+/entryGroups/[^/]+).*$', '\1')
              WHEN regexp_matches(resourceName, '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)')
              THEN 'projects/' || regexp_extract(resourceName, '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)', 1)
                   || '/locations/' || regexp_extract(resourceName, '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)', 2)
                   || '/tagTemplates/' || regexp_extract(resourceName, '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)', 3)
         END AS parentName
  FROM interactions i
),
