WITH active AS (SELECT * FROM plays WHERE state IN ('Playing', 'Paused'))
SELECT a.seq, a.ts, a.device_name, a.user_name, a.title, d.seq AS device_seq,
       date_diff('microsecond', a.ts, d.ts) / 1e6 AS offset_seconds
FROM active a
JOIN active d
    ON a.device_name = d.device_name AND a.title = d.title AND a.artist IS NOT DISTINCT FROM d.artist
    AND d.ts BETWEEN a.ts - INTERVAL 180 SECOND AND a.ts + INTERVAL 180 SECOND
WHERE a.user_name IS NOT NULL AND d.user_name IS NULL AND d.address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY abs(offset_seconds), d.seq) = 1
