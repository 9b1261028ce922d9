WITH unmigrated AS (SELECT * FROM {{read_log_generations}} WHERE generation > 1)
SELECT * FROM {{users_migrated}}
