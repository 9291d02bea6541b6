all_lines AS (
  SELECT 'sessions' AS log, line, line_id, received_at FROM session_log
  UNION ALL SELECT 'orders', line, line_id, received_at FROM order_log
  UNION ALL SELECT 'features', line, line_id, received_at FROM feature_log
)
SELECT log, line, CAST(count(*) AS BIGINT) AS copies,
       arg_min(line_id, (received_at, line_id)) AS first_line_id,
       min(received_at) AS first_received
FROM all_lines GROUP BY log, line HAVING count(*) > 1
