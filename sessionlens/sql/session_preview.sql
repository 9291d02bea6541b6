SELECT CAST(row_number() OVER (ORDER BY st_s, ssid) AS INTEGER) AS rn, ssid, st_s, start_hour, site_id, gr, browser, source
FROM kept_sessions
ORDER BY st_s, ssid
LIMIT 1000
