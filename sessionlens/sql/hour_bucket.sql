SELECT line_id, ssid,
       strftime(timezone('America/Chicago', to_timestamp(st_s)), '%Y-%m-%d %H:00') AS st_hour,
       strftime(timezone('America/Chicago', to_timestamp(start_s)), '%Y-%m-%d %H:00') AS start_hour,
       start_hour AS utc_start_hour
FROM clean_sessions
