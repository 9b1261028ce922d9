SELECT isodow(opens)::INTEGER AS weekday, hour(opens)::INTEGER AS hour, media_type,
       sum(watch_time_seconds * share) / 3600 AS total_hours
FROM (
    SELECT *,
           if(session_start = session_end, 1,
              date_diff('microsecond', greatest(session_start, opens), least(session_end, opens + INTERVAL 1 HOUR))
                  / date_diff('microsecond', session_start, session_end)) AS share
    FROM (
        SELECT *, unnest(generate_series(date_trunc('hour', session_start), session_end, INTERVAL 1 HOUR)) AS opens
        FROM {{rebuild_sessions}}
    )
)
WHERE share > 0
GROUP BY ALL
