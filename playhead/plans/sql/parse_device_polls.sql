SELECT DISTINCT ON (seq)
       seq, ts, name AS device_name, address, string_split(model, '.')[-1] AS device_model,
       string_split(playing.device_state, '.')[-1] AS state, p.app.name AS app,
       playing.title AS title, playing.artist AS artist, playing.album AS album,
       playing.series_name AS series_name, playing.season_number AS season, playing.episode_number AS episode,
       string_split(playing.media_type, '.')[-1] AS media_type,
       playing.position AS position, playing.total_time AS duration, NULL::VARCHAR AS user_name
FROM device_polls p
