SELECT * FROM plays
WHERE device_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_name ORDER BY ts DESC, seq DESC) = 1
