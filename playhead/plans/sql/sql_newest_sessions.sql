SELECT * FROM {{rebuild_sessions}}
ORDER BY session_start DESC, device_name, title, series_name, season, episode, artist, album, media_type
LIMIT 10
