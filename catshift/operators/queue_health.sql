-- include: _validated.sql
WITH per AS (SELECT queue, messageId, count(*) AS n FROM task_messages GROUP BY ALL),
d AS (
  SELECT queue, count(*) AS messages, CAST(sum(n) AS BIGINT) AS deliveries,
         count(*) FILTER (WHERE n > 1) AS redelivered
  FROM per GROUP BY queue
), r AS (
  SELECT queue, count(*) FILTER (WHERE reason = 'unparseable') AS unparseable,
         count(*) FILTER (WHERE reason = 'missing_field') AS missingField,
         count(*) FILTER (WHERE reason = 'bad_enum') AS badEnum,
         count(*) FILTER (WHERE reason = 'bad_date') AS badDate
  FROM judged GROUP BY queue
)
SELECT d.*, r.unparseable, r.missingField, r.badEnum, r.badDate FROM d JOIN r USING (queue)
