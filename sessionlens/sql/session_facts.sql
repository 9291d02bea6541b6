SELECT ssid, start_hour, site_id, gr, browser, ad, n_features, transactions,
       CAST(revenue_cents AS DOUBLE) AS revenue, converted
FROM facts
