r AS (
  SELECT site_id, substr(start_hour, 1, 10) AS start_date, ssid, revenue_cents, transactions,
         row_number() OVER (PARTITION BY site_id, substr(start_hour, 1, 10) ORDER BY revenue_cents DESC, ssid) AS rank
  FROM facts WHERE converted
)
SELECT site_id, start_date, CAST(rank AS INTEGER) AS rank, ssid, CAST(revenue_cents AS DOUBLE) AS revenue, transactions
FROM r WHERE rank <= 3
