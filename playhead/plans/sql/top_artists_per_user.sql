SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY count(*) DESC, artist)::INTEGER AS rank,
       artist, count(*) AS play_count, sum(watch_time_seconds) / 60 AS total_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY user_name) AS share
FROM {{rebuild_sessions}}
WHERE media_type = 'Music' AND user_name IS NOT NULL AND artist IS NOT NULL
GROUP BY user_name, artist
QUALIFY rank <= 5
