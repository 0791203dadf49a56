-- include: _outcomes.sql
SELECT * FROM transfer_outcomes
