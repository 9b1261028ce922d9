-- Reads `unmigrated`: log rows in the current schema.
SELECT * REPLACE (
    coalesce(user_name, if(app = 'Spotify' AND starts_with(device_name, 'Spotify (') AND contains(device_name, '):'),
                           regexp_extract(device_name, 'Spotify \(([^)]+)\):', 1), NULL)) AS user_name,
    regexp_replace(device_name, '^Spotify \([^)]+\): ', '') AS device_name,
    if(starts_with(device_model, 'Spotify-'), substr(device_model, 9), device_model) AS device_model
)
FROM unmigrated
