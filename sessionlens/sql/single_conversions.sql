totals AS (
  SELECT o.ssid, count(*) AS n, CAST(sum(CAST(o.revenue AS DECIMAL(38,2))) AS DOUBLE) AS revenue,
         min(o.start_hour) AS start_hour
  FROM clean_orders o GROUP BY o.ssid
)
SELECT t.ssid, t.revenue, t.start_hour,
       EXISTS (SELECT 1 FROM clean_sessions s WHERE s.ssid = t.ssid) AS has_session
FROM totals t WHERE n = 1
