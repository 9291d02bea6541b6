k AS (
  SELECT ssid, site_id, start_s, start_hour, 's' AS t FROM clean_sessions
  UNION ALL SELECT ssid, site_id, start_s, start_hour, 'o' FROM clean_orders
  UNION ALL SELECT ssid, site_id, start_s, start_hour, 'f' FROM clean_features
)
SELECT ssid, split_part(ssid, ':', 1) AS visitor, any_value(site_id) AS site_id, any_value(start_s) AS start_s,
       any_value(start_hour) AS start_hour,
       bool_or(t = 's') AS in_sessions, bool_or(t = 'o') AS in_orders, bool_or(t = 'f') AS in_features
FROM k GROUP BY ssid
