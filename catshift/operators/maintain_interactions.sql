-- include: _landed.sql
SELECT principal,
       count(principal) AS totalCalls,
       count(*) FILTER (WHERE permissionType = 'ADMIN_READ') AS adminReadCalls,
       count(*) FILTER (WHERE permissionType = 'DATA_READ') AS dataReadCalls,
       count(*) FILTER (WHERE permissionType = 'DATA_WRITE') AS dataWriteCalls,
       count(*) FILTER (WHERE resourceType = 'TAG_TEMPLATE') AS tagTemplateCalls,
       count(*) FILTER (WHERE resourceType = 'ENTRY_GROUP') AS entryGroupCalls,
       count(*) FILTER (WHERE resourceType = 'ENTRY') AS entryCalls
FROM interactions GROUP BY principal
