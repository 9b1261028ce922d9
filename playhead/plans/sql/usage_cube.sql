SELECT month, app, media_type, grouping(month) = 1 AS all_months, grouping(app) = 1 AS all_apps,
       grouping(media_type) = 1 AS all_media_types, count(*) AS num_sessions,
       sum(watch_time_seconds) / 3600 AS total_hours, count(DISTINCT device_name) AS num_devices
FROM (SELECT *, date_trunc('month', session_start)::DATE AS month FROM {{rebuild_sessions}})
GROUP BY CUBE (month, app, media_type)
HAVING count(*) > 0
