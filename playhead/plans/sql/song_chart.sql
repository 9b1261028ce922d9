-- Reads `sessions`.
SELECT artist, title, count(*) AS play_count,
       round(round(sum(watch_time_seconds), 6) / 60 * 10) / 10 AS total_minutes
FROM sessions
WHERE media_type = 'Music' AND artist IS NOT NULL
GROUP BY ALL
ORDER BY play_count DESC, artist, title
LIMIT 10
