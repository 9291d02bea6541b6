SELECT line_id, ssid, st_s, revenue FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM clean_sessions s WHERE s.ssid = o.ssid)
