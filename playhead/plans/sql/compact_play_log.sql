WITH candidates AS (
    SELECT *, struct_pack(ts, seq) AS place, if(user_name IS NULL, 'device', 'account') AS rule
    FROM (SELECT min(seq) AS seq, * EXCLUDE (seq) FROM plays WHERE state IN ('Playing', 'Paused') GROUP BY ALL)
)
SELECT * FROM {{pauses_suppressed}}
