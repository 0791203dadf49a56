-- include: _policy_plan.sql
WITH per AS (
  SELECT quotaId, (list_min(list_transform(dimensions, lambda d: d.value)) + 59) // 60 AS perSecond
  FROM quotas WHERE service = 'dataplex.apis.example'
), rates AS (
  SELECT CASE WHEN quotaId IN ('CatalogManagementReadsPerMinutePerProjectPerRegion',
                               'CatalogManagementReadsPerMinutePerProjectPerUserPerRegion')
              THEN 'NAME_MATCHING' ELSE 'POLICY_READS' END AS stage,
         (min(perSecond) * 20 + 99) // 100 AS rate
  FROM per
  WHERE quotaId IN ('CatalogManagementReadsPerMinutePerProjectPerRegion',
                    'CatalogManagementReadsPerMinutePerProjectPerUserPerRegion',
                    'DefaultIamPolicyRequestsPerMinutePerProjectPerRegion')
  GROUP BY 1
), unmapped AS (
  SELECT location FROM (
    SELECT DISTINCT ON (resourceName) resourceName, location FROM groups_view
    WHERE dataplexResourceName IS NULL
      AND createdAt = (SELECT max(createdAt) FROM groups_view WHERE createdAt <= DATE '2026-12-31'))
  UNION ALL
  SELECT location FROM (
    SELECT DISTINCT ON (resourceName) resourceName, location FROM templates_view
    WHERE dataplexResourceName IS NULL AND isPubliclyReadable
      AND createdAt = (SELECT max(createdAt) FROM templates_view WHERE createdAt <= DATE '2026-12-31'))
), reads AS (
  SELECT CASE WHEN system = 'DATA_CATALOG' THEN 'source'
              WHEN resourceType = 'TAG_TEMPLATE' THEN 'us-central1'
              WHEN regexp_extract(resourceName, '^projects/([^/]+)/locations/([^/]+)/', 2) = 'global'
                THEN 'us-central1'
              ELSE regexp_extract(resourceName, '^projects/([^/]+)/locations/([^/]+)/', 2) END AS lane
  FROM policy_plan
), lanes AS (
  SELECT 'NAME_MATCHING' AS stage, location AS lane, count(*) AS items FROM unmapped GROUP BY ALL
  UNION ALL
  SELECT 'POLICY_READS', lane, count(*) FROM reads GROUP BY ALL
)
SELECT l.stage, l.lane, l.items,
       CAST(CASE WHEN l.lane = 'source' THEN 2 ELSE r.rate END AS BIGINT) AS rate,
       CAST((l.items + CASE WHEN l.lane = 'source' THEN 2 ELSE r.rate END - 1)
            // CASE WHEN l.lane = 'source' THEN 2 ELSE r.rate END AS BIGINT) AS seconds
FROM lanes l LEFT JOIN rates r ON l.stage = r.stage
