WITH samples AS (SELECT *, struct_pack(ts, seq) AS place, 10 AS default_gap FROM plays)
SELECT seq, ts, device_name, title, prev_ts,
       date_diff('microsecond', prev_ts, ts) / 1e6 / 60 AS gap_minutes,
       threshold_minutes, is_new_session, session_id
FROM {{tagged_samples}}
