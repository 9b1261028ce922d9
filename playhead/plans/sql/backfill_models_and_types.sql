WITH unfilled AS (SELECT * FROM plays)
SELECT * FROM {{models_and_types_backfilled}}
