WITH dims AS (
  SELECT service, quotaId, generate_subscripts(dimensions, 1) AS pos, unnest(dimensions) AS d
  FROM quotas
), regions AS (
  SELECT service, quotaId, pos, d.value AS value,
         unnest(CASE WHEN coalesce(len(d.locations), 0) > 0 THEN d.locations ELSE ['common'] END)
           AS region
  FROM dims
)
SELECT service, quotaId, region, arg_max(value, pos) AS value
FROM regions GROUP BY service, quotaId, region
