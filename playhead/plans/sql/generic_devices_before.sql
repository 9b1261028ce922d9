SELECT device_name, user_name, count(*) AS cnt
FROM plays
WHERE seq IN (
    SELECT seq
    FROM (SELECT seq, device_name FROM plays EXCEPT SELECT seq, device_name FROM {{migrate_generic_device_names}})
)
GROUP BY ALL
