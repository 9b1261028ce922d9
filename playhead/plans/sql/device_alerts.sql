WITH RECURSIVE due AS MATERIALIZED (
    SELECT seq, device_name, ts, consecutive_failures, error FROM {{outcome_streaks}} WHERE consecutive_failures >= 3
),
sent AS (
    (SELECT * FROM due QUALIFY row_number() OVER (PARTITION BY device_name ORDER BY ts, seq) = 1)
    UNION ALL
    (
        SELECT due.*
        FROM sent JOIN due
            ON due.device_name IS NOT DISTINCT FROM sent.device_name AND due.ts >= sent.ts + INTERVAL 60 MINUTE
        QUALIFY row_number() OVER (PARTITION BY due.device_name ORDER BY due.ts, due.seq) = 1
    )
)
SELECT *, 'Device Error: ' || coalesce(device_name, 'None') AS subject FROM sent
