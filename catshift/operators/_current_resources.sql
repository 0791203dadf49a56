-- include: _views.sql
current_resources AS (
  SELECT 'ENTRY_GROUP' AS resourceType, resourceName, dataplexResourceName, createdAt
  FROM groups_view
  WHERE createdAt = (SELECT max(createdAt) FROM groups_view WHERE createdAt > DATE '1990-01-01')
  UNION ALL
  SELECT 'TAG_TEMPLATE', resourceName, dataplexResourceName, createdAt
  FROM templates_view
  WHERE createdAt = (SELECT max(createdAt) FROM templates_view WHERE createdAt > DATE '1990-01-01')
),
