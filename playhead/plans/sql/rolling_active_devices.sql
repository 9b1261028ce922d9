WITH active AS (
    SELECT device_name, day, min(day) OVER (PARTITION BY device_name) AS first_day
    FROM (SELECT DISTINCT device_name, session_start::DATE AS day FROM {{rebuild_sessions}})
    WHERE device_name IS NOT NULL
)
SELECT date, count(DISTINCT device_name) FILTER (day = date) AS devices_1d,
       count(DISTINCT device_name) FILTER (day > date - 7) AS devices_7d,
       count(DISTINCT device_name) AS devices_28d,
       count(DISTINCT device_name) FILTER (first_day = date) AS new_devices
FROM (SELECT DISTINCT day AS date FROM active) JOIN active ON day BETWEEN date - 27 AND date
GROUP BY date
