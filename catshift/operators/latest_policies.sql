-- include: _policies.sql
SELECT resourceName, system, readAt, bindings FROM stored
