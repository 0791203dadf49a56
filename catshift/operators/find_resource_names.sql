-- include: _views.sql
WITH ug AS (
  SELECT DISTINCT resourceName, projectId, location, entryGroupId AS rid FROM groups_view
  WHERE dataplexResourceName IS NULL
    AND createdAt = (SELECT max(createdAt) FROM groups_view WHERE createdAt <= DATE '2026-12-31')
), ut AS (
  SELECT DISTINCT resourceName, projectId, location, tagTemplateId AS rid FROM templates_view
  WHERE dataplexResourceName IS NULL AND isPubliclyReadable
    AND createdAt = (SELECT max(createdAt) FROM templates_view WHERE createdAt <= DATE '2026-12-31')
), c AS (
  SELECT 'ENTRY_GROUP' AS resourceType, resourceName, 1 AS rank,
         'projects/' || projectId || '/locations/' || location || '/entryGroups/' || rid AS cand FROM ug
  UNION ALL
  SELECT 'ENTRY_GROUP', resourceName, 2,
         'projects/' || projectId || '/locations/' || location || '/entryGroups/' || rid || '_' || location FROM ug
  UNION ALL
  SELECT 'TAG_TEMPLATE', resourceName, 1,
         'projects/' || projectId || '/locations/global/aspectTypes/' || rid FROM ut
  UNION ALL
  SELECT 'TAG_TEMPLATE', resourceName, 2,
         'projects/' || projectId || '/locations/global/aspectTypes/' || rid || '_' || location FROM ut
), t AS (
  SELECT name, bool_or(transferStatus IS NOT NULL) AS has_status FROM target_catalog GROUP BY name
)
SELECT c.resourceType, c.resourceName AS dataCatalogResourceName,
       arg_min(c.cand, c.rank) AS dataplexResourceName
FROM c JOIN t ON c.cand = t.name
WHERE c.resourceType = 'ENTRY_GROUP' OR t.has_status
GROUP BY c.resourceType, c.resourceName
