SELECT seq, ts, device_name, ok, consecutive_failures FROM {{outcome_streaks}}
