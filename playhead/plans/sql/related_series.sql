WITH audiences AS (
    SELECT series_name, device_name, count(*) OVER (PARTITION BY series_name) AS size
    FROM (SELECT DISTINCT series_name, device_name FROM {{rebuild_sessions}})
    WHERE series_name IS NOT NULL AND device_name IS NOT NULL
),
pairs AS (
    SELECT a.series_name, b.series_name AS related_series, count(*) AS shared_devices,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.device_name = b.device_name AND a.series_name <> b.series_name
    GROUP BY a.series_name, b.series_name, a.size, b.size
)
SELECT series_name, row_number() OVER (PARTITION BY series_name ORDER BY jaccard DESC, related_series)::INTEGER AS rank,
       related_series, shared_devices, jaccard
FROM pairs
QUALIFY rank <= 5
