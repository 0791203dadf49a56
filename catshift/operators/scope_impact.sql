-- include: _snapshots.sql
-- include: _scope.sql
-- include: _policies.sql
-- include: _attributed.sql
WITH r AS (
  SELECT DISTINCT resourceType, resourceName, managingSystem FROM current_snapshot
  WHERE projectId IN (SELECT projectId FROM scoped)
), m AS (SELECT DISTINCT resourceType, dataCatalogResourceName AS resourceName FROM name_mappings)
SELECT 'organizations/' || (SELECT id FROM scope_org) AS scope,
       (SELECT count(*) FROM scoped) AS projects,
       (SELECT count(*) FROM r WHERE managingSystem = 'DATA_CATALOG') AS resourcesSource,
       (SELECT count(*) FROM r WHERE managingSystem = 'DATAPLEX') AS resourcesTarget,
       (SELECT count(*) FROM r JOIN m USING (resourceType, resourceName)) AS mapped,
       (SELECT count(*) FROM r WHERE resourceName IN (SELECT resourceName FROM stored)) AS withPolicies,
       (SELECT count(DISTINCT a.principal) FROM attributed a
          JOIN (SELECT DISTINCT resourceType, resourceName FROM r) k
            ON a.parentType = k.resourceType AND a.parentName = k.resourceName
        WHERE a.principal IS NOT NULL) AS principals
