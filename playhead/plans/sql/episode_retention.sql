WITH views AS (
    SELECT series_name, season, episode, device_name, min(session_start) AS first_start,
           max(session_start) AS last_start, max(completion_pct) AS best_pct,
           dense_rank() OVER (PARTITION BY series_name ORDER BY season DESC, episode DESC) AS from_end
    FROM {{episode_sessions}}
    GROUP BY series_name, season, episode, device_name
)
SELECT v.series_name, v.season, v.episode, count(*) AS num_devices, avg(v.best_pct) AS avg_completion_pct,
       if(v.from_end = 1, NULL, count(*) FILTER (n.last_start > v.first_start)) AS num_continued
FROM views v
LEFT JOIN views n ON v.series_name = n.series_name AND v.device_name = n.device_name AND n.from_end = v.from_end - 1
GROUP BY v.series_name, v.season, v.episode, v.from_end
