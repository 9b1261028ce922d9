WITH speakers AS (SELECT device_name, 'HomePodMini' AS device_model FROM plays WHERE contains(device_name, 'HomePod')),
mapping AS (FROM speakers UNION SELECT * FROM model_overrides ANTI JOIN speakers USING (device_name))
SELECT device_name, device_model, count(seq) AS num_rows
FROM mapping LEFT JOIN {{backfill_models_and_types}} USING (device_name, device_model)
GROUP BY ALL
