SELECT ts::DATE AS date, count(*) AS num_rows, count(*) FILTER (lateness > 0) AS num_late,
       count(*) FILTER (lateness > 2700) AS num_very_late, max(lateness) AS max_late_seconds
FROM (SELECT ts, date_diff('microsecond', ts, max(ts) OVER (ORDER BY seq)) / 1e6 AS lateness FROM plays)
GROUP BY ALL
