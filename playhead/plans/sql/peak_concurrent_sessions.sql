WITH spans AS (SELECT session_start AS opens, session_end + INTERVAL 3 MINUTE AS closes FROM {{rebuild_sessions}}),
changes AS (
    SELECT opens AS instant, 1 AS change FROM spans
    UNION ALL SELECT closes, -1 FROM spans
    UNION ALL SELECT unnest(generate_series(opens::DATE::TIMESTAMP, closes, INTERVAL 1 DAY)), 0 FROM spans
)
SELECT instant::DATE AS date, max(running)::BIGINT AS peak_sessions,
       first(instant ORDER BY running DESC, instant) AS peak_at
FROM (SELECT instant, sum(change) OVER (ORDER BY instant) AS running FROM changes)
WHERE running > 0
GROUP BY ALL
