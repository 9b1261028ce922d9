SELECT device_name, user_name, count(*) AS cnt
FROM {{migrate_generic_device_names}}
WHERE starts_with(device_name, 'iPhone') OR starts_with(device_name, 'iPad')
GROUP BY ALL
