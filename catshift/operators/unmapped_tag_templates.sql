-- include: _views.sql
SELECT DISTINCT ON (resourceName) resourceName, projectId, location, tagTemplateId, managingSystem
FROM templates_view
WHERE dataplexResourceName IS NULL AND isPubliclyReadable
  AND createdAt = (SELECT max(createdAt) FROM templates_view WHERE createdAt <= DATE '2026-12-31')
