SELECT first(s.seq ORDER BY s.ts, s.seq) AS first_seq, s.device_name,
       min(s.ts) AS outage_start, max(s.ts) AS last_failure,
       last(s.next_ts ORDER BY s.ts, s.seq) AS recovered_at,
       count(*) AS num_failures, count(a.seq) AS num_alerts,
       last(s.error ORDER BY s.ts, s.seq) AS last_error
FROM {{outcome_streaks}} s LEFT JOIN {{device_alerts}} a ON s.seq = a.seq
WHERE NOT s.ok
GROUP BY s.device_name, s.successes
HAVING count(*) >= 3
