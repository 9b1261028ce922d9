SELECT DISTINCT ON (seq) seq, scan_ts, if(name <> '', name, 'Unknown') AS name, if(model <> '', model, 'None') AS model
FROM device_scans
