-- include: _policies.sql
WITH b AS (SELECT resourceName, system, unnest(bindings) AS b FROM stored),
m AS (SELECT resourceName, system, b.role AS role, unnest(b.members) AS member FROM b)
SELECT DISTINCT resourceName, system, role, regexp_replace(member, '^\s+|\s+$', '', 'g') AS member
FROM m WHERE member IS NOT NULL
