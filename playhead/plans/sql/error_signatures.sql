SELECT source,
       trim(translate(regexp_replace(string_split(error, chr(10))[1], '[0-9]+', '#', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS signature,
       count(DISTINCT seq) AS num_errors, count(DISTINCT origin) AS num_origins,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM (
    SELECT 'device' AS source, seq, ts, device_name AS origin, error FROM poll_outcomes WHERE NOT ok
    UNION ALL SELECT 'script', seq, ts, script_name, error FROM script_errors
)
GROUP BY ALL
