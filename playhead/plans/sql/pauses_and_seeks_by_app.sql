WITH samples AS (SELECT *, struct_pack(ts, seq) AS place, 10 AS default_gap FROM plays),
steps AS (
    SELECT app, media_type, state, lag(state) OVER media_order AS was,
           position - lag(position) OVER media_order AS moved,
           date_diff('microsecond', prev_ts, ts) / 1e6 AS elapsed
    FROM {{tagged_samples}}
    WINDOW media_order AS (PARTITION BY media ORDER BY ts, seq)
    QUALIFY is_new_session = 0
)
SELECT app, media_type, count(*) AS num_steps,
       count(*) FILTER (was = 'Playing' AND state = 'Paused') AS num_pauses,
       coalesce(sum(elapsed) FILTER (was = 'Paused'), 0) AS paused_seconds,
       count(*) FILTER (moved < 0) AS num_rewinds,
       count(*) FILTER (moved > elapsed + 30) AS num_skips
FROM steps
GROUP BY ALL
