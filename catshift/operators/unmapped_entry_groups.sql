-- include: _views.sql
SELECT DISTINCT ON (resourceName) resourceName, projectId, location, entryGroupId, managingSystem
FROM groups_view
WHERE dataplexResourceName IS NULL
  AND createdAt = (SELECT max(createdAt) FROM groups_view WHERE createdAt <= DATE '2026-12-31')
