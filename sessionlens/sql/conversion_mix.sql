totals AS (SELECT ssid, count(*) AS n FROM clean_orders GROUP BY ssid)
SELECT CAST(count(*) AS BIGINT) AS keys_with_orders,
       CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS keys_with_one_order,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS keys_with_several_orders
FROM totals
