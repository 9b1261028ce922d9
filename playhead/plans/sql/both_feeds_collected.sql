WITH candidates AS (
    SELECT *, struct_pack(ts, feed := (source = 'account'), seq) AS place, source AS rule FROM {{offered_plays}}
)
SELECT * FROM {{pauses_suppressed}}
