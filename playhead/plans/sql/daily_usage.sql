WITH sessions AS {{rebuild_sessions}} SELECT * FROM {{daily_totals}}
