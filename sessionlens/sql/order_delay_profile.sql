SELECT CAST(CASE WHEN st_s - start_s < 0 THEN -1 WHEN st_s - start_s >= 72 * 3600 THEN 72
                 ELSE floor((st_s - start_s) / 3600) END AS INTEGER) AS delay_hours,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) AS revenue,
       CAST(count(*) FILTER (WHERE st_hour <> start_hour) AS BIGINT) AS other_hour
FROM clean_orders WHERE ssid IN (SELECT ssid FROM kept_sessions)
GROUP BY 1
