-- include: _landed.sql
WITH totals AS (
  SELECT principal, count(*) AS totalCalls FROM interactions
  WHERE principal IS NOT NULL GROUP BY principal
)
SELECT CAST(row_number() OVER (ORDER BY totalCalls DESC, principal ASC) AS INTEGER) AS rank,
       principal, totalCalls
FROM totals ORDER BY totalCalls DESC, principal ASC LIMIT 20
