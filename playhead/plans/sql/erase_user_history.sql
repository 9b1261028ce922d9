SELECT DISTINCT source, seq, ts, device_name, user_name, title
FROM (
    SELECT ['plays_v1', 'plays_v2', 'plays'][generation] AS source, * FROM {{read_log_generations}}
    UNION ALL BY NAME SELECT 'account_polls' AS source, seq, ts, user_name FROM account_polls
)
WHERE NOT coalesce(user_name IN ('Default', ''), regexp_matches(device_name, '^Spotify \((Default)?\):'), false)
