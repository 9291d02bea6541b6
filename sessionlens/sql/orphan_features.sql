SELECT line_id, ssid, st_s, ad FROM clean_features f
WHERE NOT EXISTS (SELECT 1 FROM clean_sessions s WHERE s.ssid = f.ssid)
