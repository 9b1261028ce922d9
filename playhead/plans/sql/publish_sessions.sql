SELECT *, TIMESTAMP '2024-04-01 00:00:00' AS generated_at FROM {{rebuild_sessions}}
