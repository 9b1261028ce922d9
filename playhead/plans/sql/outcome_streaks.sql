SELECT *,
       count(*) FILTER (NOT ok) OVER (PARTITION BY device_name, successes ORDER BY ts, seq) AS consecutive_failures
FROM (
    SELECT *, count(*) FILTER (ok) OVER (PARTITION BY device_name ORDER BY ts, seq) AS successes,
           lead(ts) OVER (PARTITION BY device_name ORDER BY ts, seq) AS next_ts
    FROM (SELECT DISTINCT ON (seq) * FROM poll_outcomes WHERE ok IS NOT NULL)
)
