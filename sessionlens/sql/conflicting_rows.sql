SELECT line_id, ssid, st_s, gr, browser, source FROM clean_sessions
WHERE ssid IN (SELECT ssid FROM clean_sessions GROUP BY ssid HAVING count(DISTINCT gr) > 1)
ORDER BY ssid, st_s, line_id
