-- Reads `candidates`: log rows with a sortable `place` and the `rule` that may drop each of them.
SELECT * EXCLUDE (place, rule, track, programme)
FROM (
    SELECT *
    FROM (
        SELECT *, struct_pack(state, title, artist, album) AS track,
               struct_pack(state, app, title, series_name, season, episode, media_type) AS programme
        FROM candidates
    )
    QUALIFY rule <> 'account' OR state <> 'Paused' OR device_name IS NULL OR user_name IS NULL
         OR track IS DISTINCT FROM lag(track) OVER (PARTITION BY device_name, user_name ORDER BY place)
)
QUALIFY rule <> 'device' OR state <> 'Paused' OR device_name IS NULL
     OR programme IS DISTINCT FROM lag(programme) OVER (PARTITION BY device_name ORDER BY place)
