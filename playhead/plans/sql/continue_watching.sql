SELECT device_name, series_name, session_end AS last_watched, season, episode, max_position_reached, completion_pct,
       count(DISTINCT [season, episode]) OVER (PARTITION BY device_name, series_name) AS episodes_seen
FROM {{episode_sessions}}
QUALIFY row_number() OVER (
    PARTITION BY device_name, series_name
    ORDER BY session_end DESC, season DESC, episode DESC,
             max_position_reached DESC NULLS LAST, completion_pct DESC NULLS LAST
) = 1
