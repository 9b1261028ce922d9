WITH openings AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY address) AS total
    FROM {{known_devices}}
    WHERE address IS NOT NULL
    WINDOW in_order AS (PARTITION BY address ORDER BY scan_ts, seq)
    QUALIFY [name, model] IS DISTINCT FROM lag([name, model]) OVER in_order
)
SELECT address, row_number() OVER versions AS version, name, model, scan_ts AS valid_from,
       lead(scan_ts) OVER versions AS valid_to, coalesce(lead(place) OVER versions, total + 1) - place AS num_records
FROM openings
WINDOW versions AS (PARTITION BY address ORDER BY place)
