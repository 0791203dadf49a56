-- include: _policy_diff.sql
SELECT * FROM diff
