SELECT generation, seq, ts, user_name, device_name, device_model, app, title
FROM {{migrate_user_names}}
WHERE app = 'Spotify'
ORDER BY ts DESC, generation DESC, seq DESC
LIMIT 5
