tot AS (
  SELECT o.ssid, count(*) AS n, sum(CAST(o.revenue AS DECIMAL(38,2))) AS rev,
         EXISTS (SELECT 1 FROM clean_sessions s WHERE s.ssid = o.ssid) AS has_session
  FROM clean_orders o GROUP BY o.ssid
),
m AS (
  SELECT 'sessions' AS dataset, 'rows' AS metric, (SELECT count(*) FROM clean_sessions) AS n, (SELECT count(*) FROM clean_sessions) AS total
  UNION ALL SELECT 'sessions', 'distinct_keys', (SELECT count(DISTINCT ssid) FROM clean_sessions), (SELECT count(*) FROM clean_sessions)
  UNION ALL SELECT 'sessions', 'repeated_keys', (SELECT count(*) FROM (SELECT ssid FROM clean_sessions GROUP BY ssid HAVING count(*) > 1) t), (SELECT count(*) FROM clean_sessions)
  UNION ALL SELECT 'sessions', 'surplus_rows', (SELECT count(*) - count(DISTINCT ssid) FROM clean_sessions), (SELECT count(*) FROM clean_sessions)
  UNION ALL SELECT 'sessions', 'unknown_browser', (SELECT count(*) FROM clean_sessions WHERE browser = 'Unknown'), (SELECT count(*) FROM clean_sessions)
  UNION ALL SELECT 'sessions', 'without_features', (SELECT count(*) FROM clean_sessions s WHERE NOT EXISTS (SELECT 1 FROM clean_features f WHERE f.ssid = s.ssid)), (SELECT count(*) FROM clean_sessions)
  UNION ALL SELECT 'orders', 'rows', (SELECT count(*) FROM clean_orders), (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'orders', 'orphan_rows', (SELECT coalesce(sum(n), 0) FROM tot WHERE NOT has_session), (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'orders', 'keys_with_orders', (SELECT count(*) FROM tot), (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'orders', 'keys_with_one_order', (SELECT count(*) FROM tot WHERE n = 1), (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'orders', 'keys_with_several_orders', (SELECT count(*) FROM tot WHERE n > 1), (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'features', 'rows', (SELECT count(*) FROM clean_features), (SELECT count(*) FROM clean_features)
  UNION ALL SELECT 'features', 'orphan_rows', (SELECT count(*) FROM clean_features f WHERE NOT EXISTS (SELECT 1 FROM clean_sessions s WHERE s.ssid = f.ssid)), (SELECT count(*) FROM clean_features)
  UNION ALL SELECT 'features', 'missing_ad', (SELECT count(*) FROM clean_features WHERE NOT ad_given), (SELECT count(*) FROM clean_features)
  UNION ALL SELECT 'report', 'transactions', (SELECT coalesce(sum(transactions), 0) FROM facts), (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'report', 'conversions', (SELECT count(*) FROM facts WHERE converted), (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'rejects', 'malformed_json', (SELECT count(*) FROM rejects WHERE reason = 'malformed_json'), (SELECT (SELECT count(*) FROM session_log) + (SELECT count(*) FROM order_log) + (SELECT count(*) FROM feature_log))
  UNION ALL SELECT 'rejects', 'missing_field', (SELECT count(*) FROM rejects WHERE reason = 'missing_field'), (SELECT (SELECT count(*) FROM session_log) + (SELECT count(*) FROM order_log) + (SELECT count(*) FROM feature_log))
  UNION ALL SELECT 'rejects', 'bad_session_key', (SELECT count(*) FROM rejects WHERE reason = 'bad_session_key'), (SELECT (SELECT count(*) FROM session_log) + (SELECT count(*) FROM order_log) + (SELECT count(*) FROM feature_log))
  UNION ALL SELECT 'rejects', 'bad_value', (SELECT count(*) FROM rejects WHERE reason = 'bad_value'), (SELECT (SELECT count(*) FROM session_log) + (SELECT count(*) FROM order_log) + (SELECT count(*) FROM feature_log))
)
SELECT dataset, metric, CAST(n AS BIGINT) AS n, CAST(total AS BIGINT) AS total,
       CAST(round(CAST(n AS DECIMAL(38,0)) * 100 / nullif(total, 0), 2) AS DOUBLE) AS pct
FROM m
