SELECT * FROM {{rebuild_sessions}}
WHERE device_name IS NOT NULL AND series_name IS NOT NULL AND season IS NOT NULL AND episode IS NOT NULL
