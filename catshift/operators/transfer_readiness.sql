-- include: _snapshots.sql
-- include: _policies.sql
WITH r AS (
  SELECT resourceType, resourceName, bool_or(coalesce(isPubliclyReadable, false)) AS pub
  FROM current_snapshot WHERE managingSystem = 'DATA_CATALOG' GROUP BY ALL
), m AS (
  SELECT resourceType, dataCatalogResourceName AS resourceName,
         bool_or(dataplexResourceName IN (SELECT name FROM target_catalog)) AS targetExists
  FROM (SELECT DISTINCT resourceType, dataCatalogResourceName, dataplexResourceName FROM name_mappings)
  GROUP BY ALL
)
SELECT r.resourceType, r.resourceName, m.resourceName IS NOT NULL AS mapped,
       r.resourceType = 'TAG_TEMPLATE' AND NOT r.pub AS private,
       coalesce(m.targetExists, false) AS targetExists,
       r.resourceName IN (SELECT resourceName FROM stored WHERE system = 'DATA_CATALOG') AS policyRead,
       m.resourceName IS NOT NULL AND NOT (r.resourceType = 'TAG_TEMPLATE' AND NOT r.pub)
         AND coalesce(m.targetExists, false)
         AND r.resourceName IN (SELECT resourceName FROM stored WHERE system = 'DATA_CATALOG') AS ready
FROM r LEFT JOIN m ON r.resourceType = m.resourceType AND r.resourceName = m.resourceName
