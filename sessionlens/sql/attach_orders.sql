SELECT ssid, transactions, CAST(revenue_cents AS DOUBLE) AS revenue FROM facts
