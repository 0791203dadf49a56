-- include: _validated.sql
SELECT messageId, attempt, queue, reason IS NULL AS valid, reason FROM judged
