-- include: _projects.sql
SELECT projectId,
       list_filter(ancestry, lambda e: e."type" = 'ORGANIZATION')[1].id AS organizationId,
       CAST(len(ancestry) AS INTEGER) AS depth
FROM resolved WHERE status = 'OK'
