-- include: _views.sql
SELECT * FROM groups_view
