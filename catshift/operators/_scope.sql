-- include: _projects.sql
-- The default scope (organization with the most projects) and its projects.
scope_org AS (
  SELECT nodeId AS id FROM project_nodes WHERE nodeType = 'ORGANIZATION'
  GROUP BY nodeId ORDER BY count(*) DESC, nodeId ASC LIMIT 1
),
scoped AS (
  SELECT projectId, projectNumber FROM projects
  WHERE len(ancestry) > 0
    AND projectId IN (SELECT projectId FROM project_nodes
                      WHERE nodeType = 'ORGANIZATION' AND nodeId = (SELECT id FROM scope_org))
),
