WITH newest AS (
    SELECT 'device' AS source, * FROM {{latest_play}}
    UNION ALL
    SELECT 'account', * FROM plays
    QUALIFY row_number() OVER (PARTITION BY device_name, user_name ORDER BY ts DESC, seq DESC) = 1
)
SELECT p.source, p.seq, p.ts, p.device_name, p.user_name,
       n.seq AS last_seq, n.ts AS last_ts, n.state AS last_state, n.title AS last_title
FROM {{offered_plays}} p
LEFT JOIN newest n
    ON p.source = n.source AND p.device_name = n.device_name AND (p.source = 'device' OR p.user_name = n.user_name)
