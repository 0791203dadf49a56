-- include: _comparison.sql
both_sides AS (
  SELECT * FROM comparison WHERE dataCatalogBindings IS NOT NULL AND dataplexBindings IS NOT NULL
),
src_b AS (SELECT resourceType, resourceName, dataplexResourceName, unnest(dataCatalogBindings) AS b FROM both_sides),
src AS (
  SELECT DISTINCT resourceType, resourceName, dataplexResourceName, role,
         regexp_replace(m, '^\s+|\s+$', '', 'g') AS member
  FROM (SELECT resourceType, resourceName, dataplexResourceName, b.role AS role, unnest(b.members) AS m FROM src_b)
  WHERE m IS NOT NULL
),
tgt_b AS (SELECT resourceType, resourceName, dataplexResourceName, unnest(dataplexBindings) AS b FROM both_sides),
tgt AS (
  SELECT DISTINCT resourceType, resourceName, dataplexResourceName, role,
         regexp_replace(m, '^\s+|\s+$', '', 'g') AS member
  FROM (SELECT resourceType, resourceName, dataplexResourceName, b.role AS role, unnest(b.members) AS m FROM tgt_b)
  WHERE m IS NOT NULL
),
diff AS (
  SELECT coalesce(s.resourceType, t.resourceType) AS resourceType,
         coalesce(s.resourceName, t.resourceName) AS resourceName,
         coalesce(s.dataplexResourceName, t.dataplexResourceName) AS dataplexResourceName,
         coalesce(s.role, t.role) AS role, coalesce(s.member, t.member) AS member,
         CASE WHEN s.member IS NOT NULL AND t.member IS NOT NULL THEN 'KEPT'
              WHEN s.member IS NOT NULL THEN 'LOST' ELSE 'GAINED' END AS change
  FROM src s FULL OUTER JOIN tgt t
    ON s.resourceType = t.resourceType AND s.resourceName = t.resourceName
   AND s.dataplexResourceName = t.dataplexResourceName AND s.role = t.role AND s.member = t.member
),
