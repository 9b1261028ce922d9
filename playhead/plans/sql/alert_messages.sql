SELECT source, seq, ts, subject,
       concat_ws(chr(10), 'At ' || ts || summary, 'Error: ' || if(error <> '', error, 'none given'), advice) AS body
FROM (
    SELECT 'device' AS source, seq, ts, subject, error,
           printf(' the device had failed %d polls in a row.', consecutive_failures) AS summary,
           'Its playback goes unlogged meanwhile. Check its power, its network and its pairing.' AS advice
    FROM {{device_alerts}}
    UNION ALL
    SELECT 'script', seq, ts, subject, error, ' the job stopped.', 'Its output is out of date until it has run again.'
    FROM {{script_alerts}}
)
