WITH logged_once AS (
    WITH samples AS (
        SELECT *, struct_pack(ts, seq) AS place, 10 AS default_gap
        FROM plays d
        WHERE user_name IS NOT NULL OR address IS NULL OR NOT EXISTS (
            FROM plays a
            WHERE a.user_name IS NOT NULL AND a.state IN ('Playing', 'Paused')
              AND a.device_name = d.device_name AND a.title = d.title AND a.artist IS NOT DISTINCT FROM d.artist
              AND a.ts BETWEEN d.ts - INTERVAL 180 SECOND AND d.ts + INTERVAL 180 SECOND
        )
    )
    SELECT * FROM {{sessions_of_samples}}
)
SELECT media_type,
       count(*) FILTER (NOT once) AS sessions_before,
       count(*) FILTER (once) AS sessions_after,
       sum(if(once, 0, watch_time_seconds)) / 3600 AS hours_before,
       sum(if(once, watch_time_seconds, 0)) / 3600 AS hours_after
FROM (SELECT *, false AS once FROM {{rebuild_sessions}} UNION ALL SELECT *, true FROM logged_once)
GROUP BY media_type
