SELECT * FROM (SELECT DISTINCT ON (seq) * REPLACE (string_split(model, '.')[-1] AS model) FROM device_scans)
WHERE model NOT IN ('', 'Unknown')
