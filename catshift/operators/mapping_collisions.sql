WITH triples AS (
  SELECT DISTINCT resourceType, dataCatalogResourceName, dataplexResourceName FROM name_mappings
)
SELECT resourceType, dataplexResourceName, count(*) AS sources,
       list_sort(list(dataCatalogResourceName)) AS sourceNames
FROM triples GROUP BY resourceType, dataplexResourceName HAVING count(*) >= 2
