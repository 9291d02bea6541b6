SELECT * FROM kept_sessions
