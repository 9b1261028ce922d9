WITH candidates AS (
    SELECT *, struct_pack(ts, seq) AS place, 'device' AS rule
    FROM {{parse_device_polls}}
    WHERE device_name = 'Living Room' AND state IN ('Playing', 'Paused')
)
SELECT * EXCLUDE (device_model, user_name) FROM {{pauses_suppressed}}
