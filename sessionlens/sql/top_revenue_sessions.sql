SELECT CAST(row_number() OVER (ORDER BY revenue_cents DESC, ssid) AS INTEGER) AS rank, ssid, site_id, start_hour,
       transactions, CAST(revenue_cents AS DOUBLE) AS revenue
FROM facts ORDER BY revenue_cents DESC, ssid LIMIT 100
