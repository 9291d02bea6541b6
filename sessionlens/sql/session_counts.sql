SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT ssid) AS BIGINT) AS n_keys FROM clean_sessions
