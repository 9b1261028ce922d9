WITH unrepaired AS (
    WITH samples AS (
        SELECT *, struct_pack(ts, generation, seq) AS place, 10 AS default_gap FROM {{read_log_generations}}
    )
    SELECT * FROM {{sessions_of_samples}}
)
SELECT media_type,
       count(*) FILTER (NOT repaired) AS sessions_before,
       count(*) FILTER (repaired) AS sessions_after,
       sum(if(repaired, 0, watch_time_seconds)) / 3600 AS hours_before,
       sum(if(repaired, watch_time_seconds, 0)) / 3600 AS hours_after
FROM (SELECT *, false AS repaired FROM unrepaired UNION ALL SELECT *, true FROM {{repaired_sessions}})
GROUP BY media_type
