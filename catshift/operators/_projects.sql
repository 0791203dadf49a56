-- Discovered projects: catalog-API assets merged per project, with resolved ancestry.
asset_rows AS (
  SELECT regexp_extract(parentFullResourceName, '.*projects/([^/]+)$', 1) AS projectId,
         regexp_extract(project, '.*projects/([^/]+)$', 1) AS num,
         displayName = 'datacatalog.apis.example' AS isDataCatalogApiEnabled,
         displayName = 'dataplex.apis.example' AS isDataplexApiEnabled,
         regexp_matches(parentFullResourceName, '.*projects/([^/]+)$') AS parent_ok,
         regexp_matches(project, '.*projects/([^/]+)$') AS project_ok
  FROM service_assets
  WHERE assetType = 'serviceusage.apis.example/Service'
    AND displayName IN ('datacatalog.apis.example', 'dataplex.apis.example')
),
asset_projects AS (
  SELECT projectId, CAST(num AS BIGINT) AS projectNumber, isDataCatalogApiEnabled,
         isDataplexApiEnabled
  FROM asset_rows
  WHERE parent_ok AND project_ok AND regexp_matches(num, '^[0-9]+$')
    AND TRY_CAST(num AS BIGINT) IS NOT NULL
),
merged AS (
  SELECT projectId, min(projectNumber) AS projectNumber,
         bool_or(isDataCatalogApiEnabled) AS isDataCatalogApiEnabled,
         bool_or(isDataplexApiEnabled) AS isDataplexApiEnabled
  FROM asset_projects GROUP BY projectId
),
tree AS (SELECT DISTINCT ON (nodeId) nodeId, nodeType, parentId FROM folder_tree),
walk(start, path, ids, cur, status, cause) AS (
  SELECT nodeId, [{'type': nodeType, 'id': nodeId}], [nodeId], parentId,
         CASE WHEN parentId IS NULL THEN 'OK' END, CAST(NULL AS VARCHAR)
  FROM tree
  UNION ALL
  SELECT w.start,
         CASE WHEN NOT list_contains(w.ids, w.cur) AND n.nodeId IS NOT NULL
              THEN list_append(w.path, {'type': n.nodeType, 'id': n.nodeId}) ELSE w.path END,
         CASE WHEN NOT list_contains(w.ids, w.cur) AND n.nodeId IS NOT NULL
              THEN list_append(w.ids, n.nodeId) ELSE w.ids END,
         CASE WHEN NOT list_contains(w.ids, w.cur) AND n.nodeId IS NOT NULL
              THEN n.parentId ELSE w.cur END,
         CASE WHEN list_contains(w.ids, w.cur) THEN 'CYCLE'
              WHEN n.nodeId IS NULL THEN 'DANGLING'
              WHEN n.parentId IS NULL THEN 'OK' END,
         CASE WHEN list_contains(w.ids, w.cur)
              THEN list_min(list_slice(w.ids, list_position(w.ids, w.cur), len(w.ids)))
              WHEN n.nodeId IS NULL THEN w.cur END
  FROM walk w LEFT JOIN tree n ON w.cur = n.nodeId
  WHERE w.status IS NULL
),
walked AS (SELECT start, path, status, cause FROM walk WHERE status IS NOT NULL),
node_res AS (
  SELECT start AS parentId,
         CASE WHEN len(list_filter(path, lambda e: e.type IS NULL
                                    OR lower(e.type) NOT IN ('folder', 'organization'))) > 0
              THEN 'UNKNOWN_TYPE'
              WHEN status = 'DANGLING' THEN 'UNKNOWN_NODE'
              WHEN status = 'CYCLE' THEN 'CYCLE' ELSE 'OK' END AS node_status,
         list_transform(path, lambda e: {'type': upper(e.type), 'id': e.id}) AS upath
  FROM walked
),
pp AS (SELECT DISTINCT ON (nodeId) nodeId AS projectId, parentType, parentId FROM project_parents),
resolved AS (
  SELECT pp.projectId,
         CASE WHEN pp.parentId IS NULL THEN CAST([] AS STRUCT("type" VARCHAR, id VARCHAR)[])
              WHEN pp.parentType IS NOT NULL AND lower(pp.parentType) IN ('folder', 'organization')
                   AND nr.node_status = 'OK' THEN nr.upath END AS ancestry,
         CASE WHEN pp.parentId IS NULL THEN 'OK'
              WHEN pp.parentType IS NULL OR lower(pp.parentType) NOT IN ('folder', 'organization')
                THEN 'UNKNOWN_TYPE'
              WHEN nr.node_status IS NULL THEN 'UNKNOWN_NODE'
              ELSE nr.node_status END AS status
  FROM pp LEFT JOIN node_res nr ON pp.parentId = nr.parentId
),
projects AS (
  SELECT m.projectId, m.projectNumber, m.isDataCatalogApiEnabled, m.isDataplexApiEnabled,
         r.ancestry, DATE '2026-12-29' AS createdAt
  FROM merged m JOIN resolved r ON m.projectId = r.projectId
  WHERE r.status = 'OK'
),
project_nodes AS (
  SELECT projectId, e."type" AS nodeType, e.id AS nodeId
  FROM (SELECT projectId, unnest(ancestry) AS e FROM projects)
),
