WITH originals AS (SELECT min(seq) AS seq, * EXCLUDE (seq) FROM plays GROUP BY ALL)
SELECT * FROM (
    SELECT seq,
           unnest([
               if(state IN ('Playing', 'Paused'), NULL, 'bad_state'),
               if(device_name <> '', NULL, 'no_device'),
               if(position < 0, 'negative_position', NULL),
               if(duration <= 0, 'bad_duration', NULL),
               if(duration > 0 AND position > duration, 'past_end', NULL),
               if(seq IN (SELECT seq FROM originals), NULL, 'repeated')
           ]) AS problem,
           ts, device_name
    FROM plays
)
WHERE problem IS NOT NULL
