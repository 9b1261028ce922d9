SELECT name, last(address ORDER BY scan_ts, seq) AS address, last(model ORDER BY scan_ts, seq) AS model,
       min(scan_ts) AS first_seen, max(scan_ts) AS last_seen, count(*) AS num_records
FROM {{known_devices}}
WHERE name IS NOT NULL
GROUP BY name
