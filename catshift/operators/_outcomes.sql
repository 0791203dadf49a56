-- include: _views.sql
-- include: _scope.sql
-- Publish, transfer and clean-up outcomes of the default scope: plans on 2026-12-22, guards on
-- the latest snapshot on or before 2026-12-31.
plan_groups AS (
  SELECT DISTINCT resourceName, managingSystem FROM groups_view
  WHERE dataplexResourceName IS NOT NULL
    AND createdAt = (SELECT max(createdAt) FROM groups_view WHERE createdAt <= DATE '2026-12-22')
    AND projectId IN (SELECT projectId FROM scoped)
    AND regexp_matches(resourceName, '^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)')
),
plan_templates AS (
  SELECT DISTINCT resourceName, managingSystem FROM templates_view
  WHERE dataplexResourceName IS NOT NULL
    AND createdAt = (SELECT max(createdAt) FROM templates_view WHERE createdAt <= DATE '2026-12-22')
    AND projectId IN (SELECT projectId FROM scoped)
    AND regexp_matches(resourceName, '^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)')
),
plan_moves AS (
  SELECT 'ENTRY_GROUP' AS resourceType, resourceName, managingSystem FROM plan_groups
  UNION ALL SELECT 'TAG_TEMPLATE', resourceName, managingSystem FROM plan_templates
),
guard AS (
  SELECT resourceType, resourceName,
         bool_or(managingSystem = 'DATA_CATALOG') AS src, bool_or(managingSystem = 'DATAPLEX') AS tgt,
         bool_or(NOT coalesce(isPubliclyReadable, false)) AS priv
  FROM current_snapshot GROUP BY ALL
),
publish_plan AS (
  SELECT DISTINCT resourceName FROM snapshots
  WHERE resourceType = 'TAG_TEMPLATE' AND isPubliclyReadable = false
    AND createdAt = (SELECT max(createdAt) FROM snapshots
                     WHERE resourceType = 'TAG_TEMPLATE' AND createdAt <= DATE '2026-12-22')
    AND projectId IN (SELECT projectId FROM scoped)
),
publish_outcomes AS (
  SELECT 'TAG_TEMPLATE' AS resourceType, p.resourceName,
         CASE WHEN g.resourceName IS NULL THEN 'NOT_FOUND' WHEN g.priv THEN 'PROCESSED'
              ELSE 'ALREADY_PUBLIC' END AS outcome,
         CAST(CASE WHEN g.resourceName IS NULL THEN 400 ELSE 200 END AS INTEGER) AS statusCode
  FROM publish_plan p LEFT JOIN guard g
    ON g.resourceType = 'TAG_TEMPLATE' AND g.resourceName = p.resourceName
),
transfer_outcomes AS (
  SELECT DISTINCT p.resourceType, p.resourceName,
         CASE WHEN g.resourceName IS NULL THEN 'NOT_FOUND' WHEN g.src THEN 'PROCESSED'
              ELSE 'ALREADY_TRANSFERRED' END AS outcome, CAST(200 AS INTEGER) AS statusCode
  FROM plan_moves p LEFT JOIN guard g USING (resourceType, resourceName)
  WHERE p.managingSystem = 'DATA_CATALOG'
),
cleanup_outcomes AS (
  SELECT DISTINCT p.resourceType, p.resourceName,
         CASE WHEN g.resourceName IS NULL THEN 'NOT_FOUND' WHEN g.tgt AND NOT g.src THEN 'PROCESSED'
              ELSE 'NOT_TRANSFERRED' END AS outcome, CAST(200 AS INTEGER) AS statusCode
  FROM plan_moves p LEFT JOIN guard g USING (resourceType, resourceName)
  WHERE p.managingSystem = 'DATAPLEX'
),
