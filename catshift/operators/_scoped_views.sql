-- include: _views.sql
-- include: _scope.sql
-- Mapped resources of the latest view date whose project is in the default scope.
groups_in_scope AS (
  SELECT DISTINCT resourceName AS dataCatalogResourceName, dataplexResourceName, managingSystem
  FROM groups_view
  WHERE dataplexResourceName IS NOT NULL
    AND createdAt = (SELECT max(createdAt) FROM groups_view WHERE createdAt <= DATE '2026-12-31')
    AND projectId IN (SELECT projectId FROM scoped)
),
templates_in_scope AS (
  SELECT DISTINCT resourceName AS dataCatalogResourceName, dataplexResourceName, managingSystem,
         isPubliclyReadable
  FROM templates_view
  WHERE dataplexResourceName IS NOT NULL
    AND createdAt = (SELECT max(createdAt) FROM templates_view WHERE createdAt <= DATE '2026-12-31')
    AND projectId IN (SELECT projectId FROM scoped)
),
