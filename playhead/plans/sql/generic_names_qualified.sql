-- Reads `unqualified`: log rows.
SELECT * REPLACE (
    coalesce(if(device_name IN ('iPhone', 'iPad'), printf('%s (%s)', device_name, user_name), NULL), device_name)
        AS device_name
)
FROM unqualified
