-- include: _landed.sql
SELECT insertId, ts AS "timestamp", rts AS receiveTimestamp, l.severity, l.logName,
       p AS protopayload_auditlog, day
FROM landed
JOIN (SELECT DISTINCT insertId, severity, logName FROM raw_audit_log) l USING (insertId)
