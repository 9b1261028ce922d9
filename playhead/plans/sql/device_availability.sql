SELECT device_name, ts::DATE AS date, count(*) AS num_outcomes, count(*) FILTER (NOT ok) AS num_failures,
       count(*) FILTER (ok) / count(*) AS success_rate,
       max(date_diff('microsecond', ts, next_ts) / 1e6) FILTER (next_ts::DATE = ts::DATE) AS longest_gap_seconds
FROM {{outcome_streaks}}
GROUP BY device_name, ts::DATE
