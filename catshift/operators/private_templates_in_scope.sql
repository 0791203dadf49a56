-- include: _snapshots.sql
-- include: _scope.sql
SELECT DISTINCT ON (resourceName) resourceName, projectId, location, resourceId AS tagTemplateId
FROM snapshots
WHERE resourceType = 'TAG_TEMPLATE' AND isPubliclyReadable = false
  AND createdAt = (SELECT max(createdAt) FROM snapshots
                   WHERE resourceType = 'TAG_TEMPLATE' AND createdAt <= DATE '2026-12-31')
  AND projectId IN (SELECT projectId FROM scoped)
