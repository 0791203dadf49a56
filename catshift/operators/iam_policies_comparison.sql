-- include: _comparison.sql
SELECT * FROM comparison
