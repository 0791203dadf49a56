-- include: _snapshots.sql
WITH slices(resourceType, isPublic, isTransferred) AS (
  VALUES ('tag_template', true, false), ('tag_template', true, true),
         ('tag_template', false, false), ('tag_template', false, true),
         ('entry_group', CAST(NULL AS BOOLEAN), false), ('entry_group', CAST(NULL AS BOOLEAN), true)
), counts AS (
  SELECT projectId, CASE WHEN resourceType = 'TAG_TEMPLATE' THEN 'tag_template' ELSE 'entry_group' END AS rt,
         isPubliclyReadable AS pub, managingSystem = 'DATAPLEX' AS moved,
         count(DISTINCT resourceName) AS n
  FROM snapshots WHERE createdAt = DATE '2026-12-29' GROUP BY ALL
)
SELECT p.projectId, s.resourceType, s.isPublic, s.isTransferred,
       coalesce((SELECT n FROM counts c WHERE c.projectId = p.projectId AND c.rt = s.resourceType
                 AND c.moved = s.isTransferred
                 AND (s.resourceType = 'entry_group' OR c.pub = s.isPublic)), 0) AS resourceCount,
       CAST(CASE WHEN s.resourceType = 'tag_template'
                 THEN json_object('scope', p.projectId, 'resource_type', s.resourceType,
                                  'next_page_token', NULL, 'is_transferred', s.isTransferred,
                                  'created_at', '2026-12-29', 'is_public', s.isPublic)
                 ELSE json_object('scope', p.projectId, 'resource_type', s.resourceType,
                                  'next_page_token', NULL, 'is_transferred', s.isTransferred,
                                  'created_at', '2026-12-29') END AS VARCHAR) AS workItem
FROM projects p, slices s
