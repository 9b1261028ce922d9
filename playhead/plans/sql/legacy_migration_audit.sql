SELECT count(*) FILTER (app = 'Spotify' AND user_name IS NULL) AS user_rows,
       count(*) FILTER (starts_with(device_name, 'Spotify (') AND contains(device_name, '):')) AS device_name_rows,
       count(*) FILTER (starts_with(device_model, 'Spotify-')) AS device_model_rows
FROM {{read_log_generations}}
WHERE generation > 1
