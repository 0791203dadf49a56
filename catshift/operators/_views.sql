-- include: _snapshots.sql
-- The two catalog views: snapshot rows of every date with mapped target names.
groups_view AS (
  SELECT s.resourceName, s.projectId, s.location, s.resourceId AS entryGroupId,
         s.managingSystem, s.createdAt, m.dataplexResourceName
  FROM snapshots s
  LEFT JOIN (SELECT DISTINCT dataCatalogResourceName, dataplexResourceName FROM name_mappings
             WHERE resourceType = 'ENTRY_GROUP') m
    ON s.resourceName = m.dataCatalogResourceName
  WHERE s.resourceType = 'ENTRY_GROUP'
),
templates_view AS (
  SELECT s.resourceName, s.projectId, s.location, s.resourceId AS tagTemplateId,
         s.managingSystem, s.isPubliclyReadable, s.createdAt, m.dataplexResourceName
  FROM snapshots s
  LEFT JOIN (SELECT DISTINCT dataCatalogResourceName, dataplexResourceName FROM name_mappings
             WHERE resourceType = 'TAG_TEMPLATE') m
    ON s.resourceName = m.dataCatalogResourceName
  WHERE s.resourceType = 'TAG_TEMPLATE'
),
