-- include: _landed.sql
SELECT day, principal, count(*) AS entries, CAST(sum(nchecks) AS BIGINT) AS checks,
       count(DISTINCT resourceName) AS resources
FROM entries WHERE principal IS NOT NULL GROUP BY day, principal
