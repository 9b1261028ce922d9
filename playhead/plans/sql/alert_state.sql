SELECT s.device_name, last(s.consecutive_failures ORDER BY s.ts, s.seq) AS failure_count, max(a.ts) AS last_notified
FROM {{outcome_streaks}} s LEFT JOIN {{device_alerts}} a ON s.seq = a.seq
GROUP BY s.device_name
HAVING failure_count > 0 OR last_notified IS NOT NULL
