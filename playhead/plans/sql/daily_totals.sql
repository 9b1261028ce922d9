-- Reads `sessions`.
SELECT session_start::DATE AS date, count(*) AS num_sessions,
       round(round(sum(watch_time_seconds), 6) / 3600 * 100) / 100 AS total_hours,
       count(DISTINCT device_name) AS num_devices_used
FROM sessions
WHERE session_start >= TIMESTAMP '2024-03-23'
GROUP BY ALL
