-- include: _projects.sql
SELECT start AS nodeId, status, cause AS rootCause FROM walked WHERE status <> 'OK'
