SELECT p.seq, p.ts, p.device_name, p.device_model, s.scan_ts, s.scanned_model,
       p.ts >= s.scan_ts + INTERVAL 24 HOUR AS stale
FROM plays p
ASOF LEFT JOIN (SELECT name, scan_ts, arg_max(model, seq) AS scanned_model FROM {{known_devices}} GROUP BY ALL) s
    ON p.device_name = s.name AND p.ts >= s.scan_ts
