-- include: _snapshots.sql
WITH per AS (
  SELECT projectId,
         count(*) FILTER (WHERE resourceType = 'ENTRY_GROUP' AND managingSystem = 'DATA_CATALOG') AS egs,
         count(*) FILTER (WHERE resourceType = 'ENTRY_GROUP' AND managingSystem = 'DATAPLEX') AS egt,
         count(*) FILTER (WHERE resourceType = 'TAG_TEMPLATE' AND managingSystem = 'DATA_CATALOG') AS tts,
         count(*) FILTER (WHERE resourceType = 'TAG_TEMPLATE' AND managingSystem = 'DATAPLEX') AS ttt
  FROM (SELECT DISTINCT projectId, resourceType, resourceName, managingSystem FROM current_snapshot)
  GROUP BY projectId
)
SELECT n.nodeType, n.nodeId, count(DISTINCT n.projectId) AS projects,
       CAST(coalesce(sum(egs), 0) AS BIGINT) AS entryGroupsSource,
       CAST(coalesce(sum(egt), 0) AS BIGINT) AS entryGroupsTarget,
       CAST(coalesce(sum(tts), 0) AS BIGINT) AS tagTemplatesSource,
       CAST(coalesce(sum(ttt), 0) AS BIGINT) AS tagTemplatesTarget
FROM project_nodes n LEFT JOIN per p ON n.projectId = p.projectId
GROUP BY n.nodeType, n.nodeId
