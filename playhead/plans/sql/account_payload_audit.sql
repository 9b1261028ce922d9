SELECT user_name, ts::DATE AS date, count(*) AS num_polls,
       count(*) FILTER (payload_class = 'usable') AS num_usable,
       count(*) FILTER (payload_class = 'idle') AS num_idle,
       count(*) FILTER (payload_class = 'malformed') AS num_malformed
FROM {{classified_payloads}}
GROUP BY ALL
