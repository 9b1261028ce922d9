WITH neighbours AS (
    SELECT artist, title, lead(artist) OVER on_device AS next_artist, lead(title) OVER on_device AS next_title
    FROM {{rebuild_sessions}}
    WHERE media_type = 'Music' AND device_name IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL
    WINDOW on_device AS (PARTITION BY device_name ORDER BY session_start, session_end, artist, title)
    QUALIFY lead(session_start) OVER on_device <= session_end + INTERVAL 10 MINUTE
)
SELECT artist, title, next_artist, next_title, count(*) AS num_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, title) AS probability
FROM neighbours
WHERE artist <> next_artist OR title <> next_title
GROUP BY artist, title, next_artist, next_title
