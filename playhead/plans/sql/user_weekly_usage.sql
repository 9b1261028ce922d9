WITH weekly AS (
    SELECT user_name, date_trunc('week', session_start)::DATE AS week, count(*) AS num_sessions,
           sum(watch_time_seconds) / 3600 AS total_hours, count(DISTINCT device_name) AS num_devices
    FROM {{repaired_sessions}}
    WHERE user_name IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, coalesce(earlier.total_hours, 0) AS prev_week_hours
FROM weekly w LEFT JOIN weekly earlier ON w.user_name = earlier.user_name AND w.week = earlier.week + 7
