-- include: _landed.sql
SELECT insertId, resourceName, resourceType, methodName, principal, permissionType
FROM interactions
