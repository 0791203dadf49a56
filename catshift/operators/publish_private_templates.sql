-- include: _outcomes.sql
SELECT * FROM publish_outcomes
