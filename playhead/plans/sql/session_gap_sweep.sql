WITH gaps AS (SELECT unnest([5, 10, 15, 30, 60]) AS default_gap),
samples AS (SELECT *, struct_pack(ts, seq) AS place, unnest([5, 10, 15, 30, 60]) AS default_gap FROM plays)
SELECT default_gap AS gap_minutes,
       count(*) FILTER (watch_time_seconds >= 30) AS num_sessions,
       count(*) FILTER (watch_time_seconds < 30) AS num_dropped,
       coalesce(sum(watch_time_seconds) FILTER (watch_time_seconds >= 30), 0) / 3600 AS total_hours
FROM gaps LEFT JOIN {{sessions_of_any_length}} USING (default_gap)
GROUP BY default_gap
