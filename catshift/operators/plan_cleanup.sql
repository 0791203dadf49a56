-- include: _work_lists.sql
SELECT resourceType, resourceName, projectId, location, resourceId, workItem
FROM work_items WHERE managingSystem = 'DATAPLEX'
