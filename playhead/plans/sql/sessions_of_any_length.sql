SELECT media.device_name AS device_name, media.title AS title, media.artist AS artist,
       media.album AS album, media.series_name AS series_name, media.season AS season,
       media.episode AS episode, media_type,
       apps[-1] AS app, users[-1] AS user_name, addresses[-1] AS address, models[-1] AS device_model,
       times[1] AS session_start, times[-1] AS session_end,
       list_max(positions) AS max_position_reached, media_duration,
       coalesce(
           if(len(times) = 1, media_duration, NULL),
           list_max(positions) - list_min(positions),
           date_diff('microsecond', times[1], times[-1]) / 1e6
       ) AS watch_time_seconds,
       if(media_duration > 0, round(list_max(positions) / media_duration * 100 * 10) / 10, NULL) AS completion_pct,
       len(times) AS num_entries, session_id, default_gap
FROM (
    SELECT default_gap, media, session_id, media_type,
           list(ts ORDER BY ts) AS times, list(position) AS positions, max(duration) AS media_duration,
           list(app ORDER BY place) FILTER (app IS NOT NULL) AS apps,
           list(user_name ORDER BY place) FILTER (user_name IS NOT NULL) AS users,
           list(address ORDER BY place) FILTER (address IS NOT NULL) AS addresses,
           list(device_model ORDER BY place) FILTER (device_model IS NOT NULL) AS models
    FROM {{tagged_samples}}
    GROUP BY ALL
)
