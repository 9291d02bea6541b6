all_lines AS (
  SELECT 'sessions' AS log, reason FROM s_checked
  UNION ALL SELECT 'orders', reason FROM o_checked
  UNION ALL SELECT 'features', reason FROM f_checked
)
SELECT log, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE reason = 'malformed_json') AS BIGINT) AS malformed_json,
       CAST(count(*) FILTER (WHERE reason = 'missing_field') AS BIGINT) AS missing_field,
       CAST(count(*) FILTER (WHERE reason = 'bad_session_key') AS BIGINT) AS bad_session_key,
       CAST(count(*) FILTER (WHERE reason = 'bad_value') AS BIGINT) AS bad_value
FROM all_lines GROUP BY log
