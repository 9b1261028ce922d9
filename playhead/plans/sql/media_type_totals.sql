-- Reads `sessions`.
SELECT media_type,
       round(round(sum(watch_time_seconds), 6) / 3600 * 100) / 100 AS total_hours, count(*) AS num_sessions
FROM sessions
WHERE media_type IS NOT NULL
GROUP BY ALL
