-- include: _outcomes.sql
SELECT * FROM cleanup_outcomes
