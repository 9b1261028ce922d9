WITH unmigrated AS {{collection_run}},
unqualified AS {{users_migrated}},
unfilled AS {{generic_names_qualified}},
samples AS (
    SELECT *, 10 AS default_gap,
           struct_pack(ts, feed := list_position(['stored', 'device', 'account'], source), seq) AS place
    FROM {{models_and_types_backfilled}}
),
sessions AS MATERIALIZED {{sessions_of_samples}}
SELECT report, device_name, media_type, series_name, artist, title, date, user_name,
       num_sessions, total_hours, num_episodes, play_count, total_minutes, num_devices_used
FROM (
    SELECT 'hours_by_device' AS report, * FROM {{device_totals}}
    UNION ALL BY NAME SELECT 'hours_by_media_type' AS report, * FROM {{media_type_totals}}
    UNION ALL BY NAME SELECT 'top_series' AS report, * FROM {{series_chart}}
    UNION ALL BY NAME SELECT 'top_songs' AS report, * FROM {{song_chart}}
    UNION ALL BY NAME SELECT 'daily_usage' AS report, * FROM {{daily_totals}}
    UNION ALL BY NAME SELECT 'sql' AS report, user_name, count(*) AS num_sessions FROM sessions GROUP BY user_name
)
