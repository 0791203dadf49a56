-- include: _landed.sql
-- include: _comparison.sql
SELECT 'resource_interactions' AS report, count(*) AS rowCount FROM interactions
UNION ALL
SELECT 'resource_interactions_summary', count(DISTINCT coalesce(principal, '<null>'))
       + 0 * count(*) FROM interactions
UNION ALL
SELECT 'iam_policies_comparison', count(*) FROM comparison
