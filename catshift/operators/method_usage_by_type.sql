-- include: _landed.sql
SELECT methodName, any_value(resourceType) AS resourceType, count(*) AS entries,
       CAST(sum(nchecks) AS BIGINT) AS checks, count(DISTINCT principal) AS principals
FROM entries GROUP BY methodName
