-- include: _current_resources.sql
SELECT * FROM current_resources
