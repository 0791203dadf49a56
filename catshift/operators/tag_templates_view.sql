-- include: _views.sql
SELECT * FROM templates_view
