-- Reads `sessions`.
SELECT series_name,
       count(DISTINCT (season, episode)) FILTER (season IS NOT NULL AND episode IS NOT NULL) AS num_episodes,
       round(round(sum(watch_time_seconds), 6) / 3600 * 100) / 100 AS total_hours, count(*) AS num_sessions
FROM sessions
WHERE series_name IS NOT NULL
GROUP BY ALL
ORDER BY total_hours DESC, series_name
LIMIT 10
