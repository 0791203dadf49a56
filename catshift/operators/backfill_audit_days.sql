-- include: _landed.sql
SELECT day, count(DISTINCT insertId) AS entries FROM landed GROUP BY day
