WITH samples AS (
    SELECT *, 10 AS default_gap,
           struct_pack(ts, feed := list_position(['stored', 'device', 'account'], source), seq) AS place
    FROM {{collection_run}}
)
SELECT * FROM {{sessions_of_samples}}
