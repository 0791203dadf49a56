-- include: _snapshots.sql
WITH a AS (
  SELECT resourceType, resourceName, bool_or(managingSystem = 'DATAPLEX') AS moved,
         max(isPubliclyReadable) AS pub FROM snapshots WHERE createdAt = DATE '2026-12-22' GROUP BY ALL
), b AS (
  SELECT resourceType, resourceName, bool_or(managingSystem = 'DATAPLEX') AS moved,
         max(isPubliclyReadable) AS pub FROM snapshots WHERE createdAt = DATE '2026-12-29' GROUP BY ALL
), j AS (
  SELECT coalesce(a.resourceType, b.resourceType) AS resourceType,
         coalesce(a.resourceName, b.resourceName) AS resourceName,
         a.resourceName IS NOT NULL AS ina, b.resourceName IS NOT NULL AS inb,
         a.moved AS am, b.moved AS bm, a.pub AS ap, b.pub AS bp
  FROM a FULL OUTER JOIN b ON a.resourceType = b.resourceType AND a.resourceName = b.resourceName
)
SELECT resourceType, resourceName, 'ADDED' AS change FROM j WHERE inb AND NOT ina
UNION ALL SELECT resourceType, resourceName, 'REMOVED' FROM j WHERE ina AND NOT inb
UNION ALL SELECT resourceType, resourceName, 'TRANSFERRED' FROM j WHERE ina AND inb AND NOT am AND bm
UNION ALL SELECT resourceType, resourceName, 'RETURNED' FROM j WHERE ina AND inb AND am AND NOT bm
UNION ALL SELECT resourceType, resourceName, 'PUBLISHED' FROM j
  WHERE ina AND inb AND NOT coalesce(ap, false) AND coalesce(bp, false)
UNION ALL SELECT resourceType, resourceName, 'UNPUBLISHED' FROM j WHERE ina AND inb AND ap AND bp = false
