SELECT seq, ts, user_name, lag(device_name) OVER of_user AS from_device, device_name AS to_device,
       date_diff('microsecond', lag(ts) OVER of_user, ts) / 1e6 AS gap_seconds,
       [title, artist, album] IS NOT DISTINCT FROM lag([title, artist, album]) OVER of_user AS same_track
FROM {{migrate_generic_device_names}}
WHERE state IN ('Playing', 'Paused') AND user_name IS NOT NULL AND device_name IS NOT NULL
WINDOW of_user AS (PARTITION BY user_name ORDER BY ts, seq)
QUALIFY from_device <> to_device AND gap_seconds <= 600
