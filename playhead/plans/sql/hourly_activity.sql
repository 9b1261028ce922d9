SELECT date_trunc('hour', ts) AS hour_start, app, count(*) AS num_samples,
       count(*) FILTER (state = 'Playing') AS num_playing, count(DISTINCT device_name) AS num_devices
FROM plays
WHERE state IN ('Playing', 'Paused')
GROUP BY ALL
