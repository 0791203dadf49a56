-- include: _projects.sql
SELECT projectId, projectNumber, isDataCatalogApiEnabled, isDataplexApiEnabled, ancestry, createdAt
FROM projects
