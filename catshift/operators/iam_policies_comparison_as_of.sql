-- include: _views.sql
-- include: _policies.sql
WITH r AS (
  SELECT 'ENTRY_GROUP' AS resourceType, resourceName, dataplexResourceName FROM groups_view
  WHERE createdAt = (SELECT max(createdAt) FROM groups_view WHERE createdAt <= DATE '2026-12-31')
  UNION ALL
  SELECT 'TAG_TEMPLATE', resourceName, dataplexResourceName FROM templates_view
  WHERE createdAt = (SELECT max(createdAt) FROM templates_view WHERE createdAt <= DATE '2026-12-31')
)
SELECT r.resourceType, r.resourceName, r.dataplexResourceName,
       dc.bindings AS dataCatalogBindings, dp.bindings AS dataplexBindings
FROM r
LEFT JOIN stored dc ON r.resourceName = dc.resourceName AND dc.system = 'DATA_CATALOG'
LEFT JOIN stored dp ON r.dataplexResourceName = dp.resourceName AND dp.system = 'DATAPLEX'
