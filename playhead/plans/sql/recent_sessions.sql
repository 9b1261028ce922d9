SELECT session_start, session_end, device_name,
       if(series_name IS NOT NULL, printf('%s S%dE%d', series_name, season, episode),
          if(artist IS NOT NULL, printf('%s - %s', artist, title), title)) AS display_title,
       media_type, round(watch_time_seconds / 60 * 10) / 10 AS watch_minutes, completion_pct, num_entries
FROM {{rebuild_sessions}}
ORDER BY session_start DESC, device_name, title, series_name, season, episode, artist, album, media_type
LIMIT 20
