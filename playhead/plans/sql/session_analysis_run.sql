SELECT unnest(['sessions', 'csv_export', 'parquet_export', 'published']) AS output, count(*) AS num_rows
FROM {{rebuild_sessions}}
UNION ALL SELECT 'recent_sessions', count(*) FROM {{recent_sessions}}
UNION ALL SELECT 'hours_by_device', count(*) FROM {{hours_by_device}}
UNION ALL SELECT 'hours_by_media_type', count(*) FROM {{hours_by_media_type}}
UNION ALL SELECT 'top_series', count(*) FROM {{top_series}}
UNION ALL SELECT 'top_songs', count(*) FROM {{top_songs}}
UNION ALL SELECT 'daily_usage', count(*) FROM {{daily_usage}}
UNION ALL SELECT 'manifest', 1
