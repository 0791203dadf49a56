-- include: _snapshots.sql
WITH r AS (
  SELECT createdAt, resourceType, resourceName, bool_or(managingSystem = 'DATAPLEX') AS moved,
         bool_or(isPubliclyReadable = false) AS priv
  FROM snapshots WHERE createdAt <= DATE '2026-12-31' GROUP BY ALL
), m AS (SELECT DISTINCT resourceType, dataCatalogResourceName AS resourceName FROM name_mappings),
c AS (
  SELECT r.createdAt, r.resourceType, count(*) AS total,
         count(m.resourceName) AS mapped,
         count(*) FILTER (WHERE r.resourceType = 'TAG_TEMPLATE' AND coalesce(r.priv, false)) AS private,
         count(*) FILTER (WHERE r.moved) AS transferred
  FROM r LEFT JOIN m ON r.resourceType = m.resourceType AND r.resourceName = m.resourceName
  GROUP BY r.createdAt, r.resourceType
)
SELECT createdAt AS snapshotDate, resourceType, total, mapped, private, transferred,
       transferred - lag(transferred) OVER (PARTITION BY resourceType ORDER BY createdAt)
         AS transferredChange
FROM c
