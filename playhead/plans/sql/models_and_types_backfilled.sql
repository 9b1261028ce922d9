-- Reads `unfilled`: log rows.
SELECT * REPLACE (
    CASE WHEN media_type IS DISTINCT FROM 'Unknown' THEN media_type
         WHEN contains(device_model, 'HomePod') OR artist IS NOT NULL THEN 'Music'
         WHEN series_name IS NOT NULL THEN 'Video'
         ELSE 'Unknown' END AS media_type
)
FROM (
    SELECT u.* REPLACE (
        coalesce(u.device_model, if(contains(u.device_name, 'HomePod'), 'HomePodMini', o.device_model)) AS device_model
    )
    FROM unfilled u LEFT JOIN model_overrides o ON u.device_name = o.device_name
)
