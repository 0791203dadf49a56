-- include: _scope.sql
SELECT projectId, projectNumber FROM scoped
