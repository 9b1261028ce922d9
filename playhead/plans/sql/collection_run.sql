WITH candidates AS (
    SELECT *, source AS rule,
           struct_pack(ts, feed := list_position(['stored', 'device', 'account'], source), seq) AS place
    FROM (SELECT 'stored' AS source, * FROM plays UNION ALL SELECT * FROM {{offered_plays}})
)
SELECT * FROM {{pauses_suppressed}}
