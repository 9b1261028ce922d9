WITH samples AS (
    SELECT *, struct_pack(ts, generation, seq) AS place, 10 AS default_gap FROM {{repair_history}}
)
SELECT * FROM {{sessions_of_samples}}
