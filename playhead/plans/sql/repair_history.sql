WITH unmigrated AS (
    SELECT *, [user_name, device_name, device_model, media_type] AS original FROM {{read_log_generations}}
),
unqualified AS {{users_migrated}},
unfilled AS {{generic_names_qualified}}
SELECT * EXCLUDE (original), original IS DISTINCT FROM [user_name, device_name, device_model, media_type] AS changed
FROM {{models_and_types_backfilled}}
