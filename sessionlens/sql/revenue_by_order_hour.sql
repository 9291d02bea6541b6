SELECT o.st_hour AS order_hour, o.site_id, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(CAST(o.revenue AS DECIMAL(38,2))) AS DOUBLE) AS revenue,
       CAST(count(*) FILTER (WHERE o.st_hour <> o.start_hour) AS BIGINT) AS late_transactions
FROM clean_orders o WHERE o.ssid IN (SELECT ssid FROM kept_sessions)
GROUP BY 1, 2
