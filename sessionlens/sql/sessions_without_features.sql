SELECT line_id, ssid, start_hour, site_id FROM clean_sessions s
WHERE NOT EXISTS (SELECT 1 FROM clean_features f WHERE f.ssid = s.ssid)
