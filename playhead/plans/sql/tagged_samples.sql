-- Reads `samples`: log rows with a sortable `place` and the `default_gap` in minutes.
SELECT *,
       count_if(is_new_session = 1) OVER (PARTITION BY default_gap, media ORDER BY place)::BIGINT AS session_id
FROM (
    SELECT *,
           lag(ts) OVER (PARTITION BY default_gap, media ORDER BY place) AS prev_ts,
           if(app = 'YouTube TV', 45, if(media_type = 'Video', 30, default_gap)) AS threshold_minutes,
           coalesce(ts > prev_ts + to_minutes(threshold_minutes), true)::INTEGER AS is_new_session
    FROM (
        SELECT *, struct_pack(device_name, title, series_name, season, episode, artist, album) AS media
        FROM samples
        WHERE state IN ('Playing', 'Paused')
    )
)
