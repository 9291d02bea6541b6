lags AS (
  SELECT 'sessions' AS log, CAST(floor(epoch(received_at)) AS BIGINT) - st_s AS lag FROM clean_sessions
  UNION ALL SELECT 'orders', CAST(floor(epoch(received_at)) AS BIGINT) - st_s FROM clean_orders
  UNION ALL SELECT 'features', CAST(floor(epoch(received_at)) AS BIGINT) - st_s FROM clean_features
)
SELECT log,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag < 60 THEN 'under_1m' WHEN lag < 3600 THEN 'under_1h'
            WHEN lag < 86400 THEN 'under_1d' ELSE 'later' END AS band,
       CAST(count(*) AS BIGINT) AS lines, CAST(max(lag) AS BIGINT) AS max_lag_s
FROM lags GROUP BY 1, 2
