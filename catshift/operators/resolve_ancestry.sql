-- include: _projects.sql
SELECT projectId, ancestry, status FROM resolved
