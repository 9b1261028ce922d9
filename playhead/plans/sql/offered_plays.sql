WITH unqualified AS {{parse_account_polls}}
SELECT 'device' AS source, * REPLACE (
    CASE WHEN media_type <> 'Unknown' THEN media_type
         WHEN contains(device_model, 'HomePod') THEN 'Music'
         WHEN contains(device_model, 'AppleTV') THEN 'Video'
         ELSE media_type END AS media_type
)
FROM {{parse_device_polls}}
WHERE state IN ('Playing', 'Paused')
UNION ALL SELECT 'account', * FROM {{generic_names_qualified}}
