WITH per AS (
  SELECT quotaId, (list_min(list_transform(dimensions, lambda d: d.value)) + 59) // 60 AS perSecond
  FROM quotas WHERE service = 'dataplex.apis.example'
), lanes AS (
  SELECT CASE WHEN quotaId IN ('CatalogManagementReadsPerMinutePerProjectPerRegion',
                               'CatalogManagementReadsPerMinutePerProjectPerUserPerRegion')
              THEN 'NAME_MATCHING'
              WHEN quotaId = 'DefaultIamPolicyRequestsPerMinutePerProjectPerRegion'
              THEN 'POLICY_READS' END AS lane, perSecond
  FROM per
)
SELECT lane, CAST(min(perSecond) AS BIGINT) AS perSecondQuota,
       CAST((min(perSecond) * 20 + 99) // 100 AS BIGINT) AS rate
FROM lanes WHERE lane IS NOT NULL GROUP BY lane
