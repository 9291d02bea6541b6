SELECT line_id, ssid, site_id, st_s, start_s, st_hour, start_hour, revenue FROM clean_orders
