SELECT line_id, ssid, site_id, st_s, start_s, st_hour, start_hour, browser, gr, source FROM clean_sessions
