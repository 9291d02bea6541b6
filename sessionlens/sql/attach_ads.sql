SELECT ssid, ad, n_features FROM facts
