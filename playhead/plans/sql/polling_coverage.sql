WITH period AS (SELECT min(ts) AS opens, max(ts) AS closes FROM poll_outcomes WHERE ok IS NOT NULL)
SELECT device_name, last_found, last_polled, last_answered,
       CASE WHEN last_polled IS NULL
                THEN if(last_found < opens, 'retired', if(first_seen <= closes, 'never_polled', 'too_new'))
            WHEN last_answered IS NULL THEN 'never_answered'
            WHEN last_found IS NOT NULL AND least(last_found, closes) >= last_polled + INTERVAL 24 HOUR THEN 'not_polled'
            WHEN last_found IS NULL OR last_polled >= last_found + INTERVAL 24 HOUR THEN 'not_found'
            ELSE 'ok' END AS status
FROM (SELECT name AS device_name, first_seen, last_seen AS last_found FROM {{device_registry}})
FULL JOIN (
    SELECT device_name, max(ts) AS last_polled, max(ts) FILTER (ok) AS last_answered
    FROM poll_outcomes
    WHERE ok IS NOT NULL AND device_name IS NOT NULL
    GROUP BY ALL
) USING (device_name), period
