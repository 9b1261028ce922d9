SELECT device_name, device_model, media_type, count(*) AS count FROM {{backfill_models_and_types}} GROUP BY ALL
