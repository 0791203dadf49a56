-- include: _current_resources.sql
-- include: _policies.sql
comparison AS (
  SELECT r.resourceType, r.resourceName, r.dataplexResourceName,
         dc.bindings AS dataCatalogBindings, dp.bindings AS dataplexBindings
  FROM current_resources r
  LEFT JOIN stored dc ON r.resourceName = dc.resourceName AND dc.system = 'DATA_CATALOG'
  LEFT JOIN stored dp ON r.dataplexResourceName = dp.resourceName AND dp.system = 'DATAPLEX'
),
