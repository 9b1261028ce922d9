WITH candidates AS (
    SELECT *, struct_pack(ts, seq) AS place, source AS rule FROM {{offered_plays}} WHERE source = 'account'
)
SELECT * EXCLUDE (source) FROM {{pauses_suppressed}}
