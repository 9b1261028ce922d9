WITH earlier AS {{rebuild_sessions}}, later AS {{polls_to_sessions}},
differing AS (
    SELECT *, count(*) OVER (
        PARTITION BY device_name, title, series_name, season, episode, artist, album, media_type, session_id
    ) AS sides
    FROM (
        SELECT true AS is_later, * FROM (FROM later EXCEPT FROM earlier)
        UNION ALL SELECT false, * FROM (FROM earlier EXCEPT FROM later)
    )
)
SELECT if(sides = 2, 'update', if(is_later, 'insert', 'delete')) AS change, * EXCLUDE (is_later, sides),
       TIMESTAMP '2024-04-08 00:00:00' AS generated_at
FROM differing
WHERE is_later OR sides = 1
