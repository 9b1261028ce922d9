SELECT * EXCLUDE (session_id) FROM {{rebuild_sessions}}
