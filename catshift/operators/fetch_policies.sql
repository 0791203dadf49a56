-- include: _policy_plan.sql
-- include: _policies.sql
SELECT DISTINCT p.resourceName, p.system,
       coalesce(s.bindings, CAST([] AS STRUCT("role" VARCHAR, members VARCHAR[])[])) AS bindings
FROM policy_plan p LEFT JOIN stored s ON p.resourceName = s.resourceName AND p.system = s.system
