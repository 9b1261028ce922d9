-- The network is made part of the device's name, which cuts sessions within each home.
WITH addressed AS (
    SELECT *, nullif(rtrim(regexp_replace(address, '[^.:]*$', ''), '.:'), '') AS seen_in FROM plays
),
listed AS (
    SELECT user_name, min(network) AS lives_in
    FROM (SELECT unnest(user_names) AS user_name, nullif(rtrim(network, '.:'), '') AS network FROM homes)
    GROUP BY ALL HAVING count(DISTINCT network) = 1
),
placed AS (
    SELECT *, coalesce(seen_in, lives_in, if(count(DISTINCT seen_in) OVER named = 1 AND device_name IS NOT NULL,
                                             min(seen_in) OVER named, NULL)) AS placed_in
    FROM addressed LEFT JOIN listed USING (user_name)
    WINDOW named AS (PARTITION BY device_name)
),
homed AS (
    SELECT *, coalesce(placed_in, if(count(DISTINCT placed_in) OVER owned = 1 AND user_name IS NOT NULL,
                                     min(placed_in) OVER owned, NULL)) AS network
    FROM placed
    WINDOW owned AS (PARTITION BY user_name)
),
samples AS (
    SELECT * REPLACE (struct_pack(network, name := device_name) AS device_name),
           struct_pack(ts, seq) AS place, 10 AS default_gap
    FROM homed
)
SELECT device_name.network AS network, count(*) AS num_sessions, sum(watch_time_seconds) / 3600 AS total_hours,
       count(DISTINCT device_name.name) AS num_devices
FROM {{sessions_of_samples}}
GROUP BY ALL
