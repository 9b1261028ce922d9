SELECT f.seq, f.ts, f.device_name, f.error, p.seq AS poll_seq, p.ts AS poll_ts, p.title
FROM poll_outcomes f
JOIN {{parse_device_polls}} p ON f.device_name = p.device_name AND p.ts BETWEEN f.ts - INTERVAL 10 MINUTE AND f.ts
WHERE NOT f.ok AND p.state = 'Playing'
QUALIFY row_number() OVER (PARTITION BY f.seq ORDER BY p.ts DESC, p.seq DESC) = 1
