-- Reads `sessions`.
SELECT device_name,
       round(round(sum(watch_time_seconds), 6) / 3600 * 100) / 100 AS total_hours, count(*) AS num_sessions
FROM sessions
GROUP BY ALL
