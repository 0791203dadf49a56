-- include: _snapshots.sql
SELECT resourceType, resourceName, projectId, location, resourceId, managingSystem,
       isPubliclyReadable, createdAt
FROM snapshots WHERE createdAt = DATE '2026-12-29'
