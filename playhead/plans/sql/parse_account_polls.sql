SELECT seq, ts,
       if(json_exists(reply, '$.device.name'), reply ->> '$.device.name', 'Unknown Device') AS device_name,
       NULL::VARCHAR AS address,
       if(json_exists(reply, '$.device.type'), reply ->> '$.device.type', 'Unknown') AS device_model,
       if((reply ->> '$.is_playing') = 'true', 'Playing', 'Paused') AS state,
       'Spotify' AS app, reply ->> '$.item.name' AS title,
       list_aggregate(reply ->> '$.item.artists[*].name', 'string_agg', ', ') AS artist,
       reply ->> '$.item.album.name' AS album,
       NULL::VARCHAR AS series_name, NULL::INTEGER AS season, NULL::INTEGER AS episode, 'Music' AS media_type,
       nullif((reply ->> '$.progress_ms')::DOUBLE, 0) / 1000 AS position,
       nullif((reply ->> '$.item.duration_ms')::DOUBLE, 0) / 1000 AS duration,
       user_name
FROM {{classified_payloads}}
WHERE payload_class = 'usable'
