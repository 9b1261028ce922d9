SELECT count(*) FILTER (media_type = 'Music' AND contains(device_model, 'HomePod')) AS music_on_homepod,
       count(artist) FILTER (media_type = 'Music') AS music_with_artist,
       count(series_name) FILTER (media_type = 'Video') AS video_with_series
FROM {{backfill_models_and_types}}
