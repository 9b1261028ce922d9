WITH spans AS (
    SELECT device_name, session_start, max(session_end) + INTERVAL 3 MINUTE AS closes, count(*) AS sessions
    FROM {{rebuild_sessions}}
    WHERE device_name IS NOT NULL
    GROUP BY ALL
),
flagged AS (
    SELECT *, session_start > max(closes) OVER (
               PARTITION BY device_name ORDER BY session_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS opens
    FROM spans
)
SELECT device_name, min(session_start) AS period_start, max(closes) AS period_end,
       sum(sessions)::BIGINT AS num_sessions,
       date_diff('microsecond', min(session_start), max(closes)) / 1e6 AS busy_seconds
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_name ORDER BY session_start) AS period FROM flagged)
GROUP BY device_name, period
