totals AS (
  SELECT o.ssid, count(*) AS n, sum(CAST(o.revenue AS DECIMAL(38,2))) AS rev,
         EXISTS (SELECT 1 FROM clean_sessions s WHERE s.ssid = o.ssid) AS has_session
  FROM clean_orders o GROUP BY o.ssid
)
SELECT CAST((SELECT count(*) FROM clean_orders) AS BIGINT) AS order_rows,
       CAST((SELECT coalesce(sum(n), 0) FROM totals WHERE NOT has_session) AS BIGINT) AS orphan_order_rows,
       CAST((SELECT coalesce(sum(transactions), 0) FROM facts) AS BIGINT) AS report_transactions,
       CAST((SELECT count(*) FROM totals) AS BIGINT) AS order_keys,
       CAST((SELECT count(*) FROM totals WHERE NOT has_session) AS BIGINT) AS orphan_keys,
       CAST((SELECT count(*) FROM totals WHERE has_session AND rev <= 0) AS BIGINT) AS nonpositive_keys,
       CAST((SELECT count(*) FROM facts WHERE converted) AS BIGINT) AS report_conversions
