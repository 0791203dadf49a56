-- include: _snapshots.sql
WITH triples AS (
  SELECT DISTINCT resourceType, dataCatalogResourceName, dataplexResourceName FROM name_mappings
), flagged AS (
  SELECT t.*,
         NOT EXISTS (SELECT 1 FROM current_snapshot c WHERE c.resourceType = t.resourceType
                     AND c.resourceName = t.dataCatalogResourceName) AS sourceMissing,
         NOT EXISTS (SELECT 1 FROM target_catalog g WHERE g.name = t.dataplexResourceName) AS targetMissing,
         (SELECT count(*) FROM triples o WHERE o.resourceType = t.resourceType
            AND o.dataCatalogResourceName = t.dataCatalogResourceName) > 1 AS conflicting
  FROM triples t
)
SELECT * FROM flagged WHERE sourceMissing OR targetMissing OR conflicting
