h AS (SELECT site_id, start_hour, sum(revenue_cents) AS rev FROM facts GROUP BY 1, 2)
SELECT site_id, start_hour, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY site_id ORDER BY start_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_revenue
FROM h
