SELECT media_type, count(*) AS count,
       round(count(*) * 100::DOUBLE / (SELECT count(*) FROM plays) * 100) / 100 AS percentage
FROM {{backfill_models_and_types}}
GROUP BY media_type
