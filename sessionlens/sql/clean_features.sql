SELECT line_id, ssid, site_id, st_s, start_s, st_hour, start_hour, ad, feature1, feature2, feature3, feature4 FROM clean_features
