-- include: _landed.sql
SELECT day, count(*) AS entries,
       count(*) FILTER (WHERE epoch_us(rts) - epoch_us(ts) > 86400000000) AS lateEntries,
       CAST(floor(max(epoch_us(rts) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS maxDelaySeconds
FROM entries GROUP BY day
