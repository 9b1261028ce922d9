WITH samples AS (SELECT *, struct_pack(ts, seq) AS place, 10 AS default_gap FROM plays)
SELECT * FROM {{sessions_of_samples}}
