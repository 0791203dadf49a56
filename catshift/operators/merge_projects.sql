-- include: _projects.sql
SELECT projectId, projectNumber, isDataCatalogApiEnabled, isDataplexApiEnabled FROM merged
