WITH flagged AS (
    SELECT *, session_start - INTERVAL 30 MINUTE > max(session_end) OVER (
               PARTITION BY device_name, series_name ORDER BY session_start
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
           ) AS opens
    FROM {{episode_sessions}}
)
SELECT device_name, series_name, min(session_start) AS run_start, max(session_end) AS run_end,
       count(DISTINCT (season, episode)) AS num_episodes, count(*) AS num_sessions,
       sum(watch_time_seconds) / 3600 AS total_hours
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_name, series_name ORDER BY session_start) AS run
    FROM flagged
)
GROUP BY device_name, series_name, run
HAVING num_episodes >= 3
