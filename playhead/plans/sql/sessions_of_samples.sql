SELECT * EXCLUDE (default_gap) FROM {{sessions_of_any_length}} WHERE watch_time_seconds >= 30
