-- Stored policies: the newest read per resource and system (more bindings win a tie).
stored AS (
  SELECT resourceName, system, readAt, bindings FROM policy_reads
  QUALIFY row_number() OVER (PARTITION BY resourceName, system
                             ORDER BY readAt DESC, coalesce(len(bindings), -1) DESC,
                                      coalesce(CAST(to_json(bindings) AS VARCHAR), '') DESC) = 1
),
