all_lines AS (
  SELECT 'sessions' AS log, file, received_at, reason FROM s_checked
  UNION ALL SELECT 'orders', file, received_at, reason FROM o_checked
  UNION ALL SELECT 'features', file, received_at, reason FROM f_checked
)
SELECT log, file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM all_lines GROUP BY log, file
