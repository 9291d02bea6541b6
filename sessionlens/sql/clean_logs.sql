-- Cleaning rules of the three logs, restated with DuckDB's JSON functions.
-- A line is accepted when it is exactly one JSON object with every required
-- key present and non-null, a valid session key, and well-typed values.
WITH
s_typed AS (
  SELECT line_id, file, received_at, line,
         coalesce(json_valid(line), false) AND coalesce(try(json_type(line)) = 'OBJECT', false) AS is_obj,
         try(json_type(line, '$.st')) AS t_st, try(json_type(line, '$.gr')) AS t_gr,
         try(json_type(line, '$.source')) AS t_source, try(json_type(line, '$.ssid')) AS t_ssid,
         try(json_type(line, '$.browser')) AS t_browser,
         try(json_extract_string(line, '$.st')) AS x_st, try(json_extract_string(line, '$.gr')) AS x_gr,
         try(json_extract_string(line, '$.source')) AS x_source, try(json_extract_string(line, '$.ssid')) AS x_ssid,
         try(json_extract_string(line, '$.browser')) AS x_browser
  FROM session_log
),
o_typed AS (
  SELECT line_id, file, received_at, line,
         coalesce(json_valid(line), false) AND coalesce(try(json_type(line)) = 'OBJECT', false) AS is_obj,
         try(json_type(line, '$.st')) AS t_st, try(json_type(line, '$.revenue')) AS t_revenue,
         try(json_type(line, '$.ssid')) AS t_ssid,
         try(json_extract_string(line, '$.st')) AS x_st, try(json_extract_string(line, '$.revenue')) AS x_revenue,
         try(json_extract_string(line, '$.ssid')) AS x_ssid
  FROM order_log
),
f_typed AS (
  SELECT line_id, file, received_at, line,
         coalesce(json_valid(line), false) AND coalesce(try(json_type(line)) = 'OBJECT', false) AS is_obj,
         try(json_type(line, '$.st')) AS t_st, try(json_type(line, '$.ssid')) AS t_ssid,
         try(json_type(line, '$.ad')) AS t_ad,
         try(json_type(line, '$.feature1')) AS t_f1, try(json_type(line, '$.feature2')) AS t_f2,
         try(json_type(line, '$.feature3')) AS t_f3, try(json_type(line, '$.feature4')) AS t_f4,
         try(json_extract_string(line, '$.st')) AS x_st, try(json_extract_string(line, '$.ssid')) AS x_ssid,
         try(json_extract_string(line, '$.ad')) AS x_ad,
         try(json_extract_string(line, '$.feature1')) AS x_f1, try(json_extract_string(line, '$.feature2')) AS x_f2,
         try(json_extract_string(line, '$.feature3')) AS x_f3, try(json_extract_string(line, '$.feature4')) AS x_f4
  FROM feature_log
),
e_typed AS (
  SELECT line_id, file, received_at, line,
         coalesce(json_valid(line), false) AND coalesce(try(json_type(line)) = 'OBJECT', false) AS is_obj,
         try(json_type(line, '$.st')) AS t_st, try(json_type(line, '$.event')) AS t_event,
         try(json_type(line, '$.page')) AS t_page, try(json_type(line, '$.seq')) AS t_seq,
         try(json_type(line, '$.ssid')) AS t_ssid,
         try(json_extract_string(line, '$.st')) AS x_st, try(json_extract_string(line, '$.event')) AS x_event,
         try(json_extract_string(line, '$.page')) AS x_page, try(json_extract_string(line, '$.seq')) AS x_seq,
         try(json_extract_string(line, '$.ssid')) AS x_ssid
  FROM event_log
),
clean_events AS (
  SELECT line_id, x_ssid AS ssid,
         CAST(string_split(x_ssid, ':')[2] AS INTEGER) AS site_id,
         CAST(x_st AS BIGINT) AS st_s,
         CAST(string_split(x_ssid, ':')[3] AS BIGINT) AS start_s,
         strftime(make_timestamp(CAST(x_st AS BIGINT) * 1000000), '%Y-%m-%d %H:00') AS st_hour,
         strftime(make_timestamp(CAST(string_split(x_ssid, ':')[3] AS BIGINT) * 1000000), '%Y-%m-%d %H:00') AS start_hour,
         x_event AS event, x_page AS page, CAST(x_seq AS BIGINT) AS seq
  FROM e_typed
  WHERE is_obj AND t_ssid = 'VARCHAR' AND len(string_split(x_ssid, ':')) = 3
    AND regexp_full_match(string_split(x_ssid, ':')[2], '[+-]?[0-9]+')
    AND regexp_full_match(string_split(x_ssid, ':')[3], '[+-]?[0-9]+')
    AND try_cast(string_split(x_ssid, ':')[2] AS INTEGER) IS NOT NULL
    AND coalesce(try_cast(string_split(x_ssid, ':')[3] AS BIGINT) BETWEEN 0 AND 253402300799, false)
    AND t_st IN ('UBIGINT', 'BIGINT') AND coalesce(try_cast(x_st AS BIGINT) BETWEEN 0 AND 253402300799, false)
    AND t_event = 'VARCHAR' AND t_page = 'VARCHAR'
    AND t_seq IN ('UBIGINT', 'BIGINT') AND try_cast(x_seq AS BIGINT) IS NOT NULL
),
s_checked AS (
  SELECT *,
         CASE WHEN NOT is_obj THEN 'malformed_json'
              WHEN coalesce(t_st, 'NULL') = 'NULL' OR coalesce(t_gr, 'NULL') = 'NULL'
                OR coalesce(t_source, 'NULL') = 'NULL' OR coalesce(t_ssid, 'NULL') = 'NULL' THEN 'missing_field'
              WHEN NOT (t_ssid = 'VARCHAR' AND len(string_split(x_ssid, ':')) = 3
                        AND regexp_full_match(string_split(x_ssid, ':')[2], '[+-]?[0-9]+')
                        AND regexp_full_match(string_split(x_ssid, ':')[3], '[+-]?[0-9]+')
                        AND try_cast(string_split(x_ssid, ':')[2] AS BIGINT) IS NOT NULL
                        AND try_cast(string_split(x_ssid, ':')[3] AS BIGINT) IS NOT NULL) THEN 'bad_session_key'
              WHEN NOT (t_st IN ('UBIGINT', 'BIGINT') AND coalesce(try_cast(x_st AS BIGINT) BETWEEN 0 AND 253402300799, false)
                        AND t_gr IN ('UBIGINT', 'BIGINT') AND try_cast(x_gr AS INTEGER) IS NOT NULL
                        AND t_source = 'VARCHAR'
                        AND coalesce(t_browser, 'NULL') IN ('NULL', 'VARCHAR')
                        AND try_cast(string_split(x_ssid, ':')[2] AS INTEGER) IS NOT NULL
                        AND coalesce(try_cast(string_split(x_ssid, ':')[3] AS BIGINT) BETWEEN 0 AND 253402300799, false))
                   THEN 'bad_value'
         END AS reason
  FROM s_typed
),
o_checked AS (
  SELECT *,
         CASE WHEN NOT is_obj THEN 'malformed_json'
              WHEN coalesce(t_st, 'NULL') = 'NULL' OR coalesce(t_revenue, 'NULL') = 'NULL'
                OR coalesce(t_ssid, 'NULL') = 'NULL' THEN 'missing_field'
              WHEN NOT (t_ssid = 'VARCHAR' AND len(string_split(x_ssid, ':')) = 3
                        AND regexp_full_match(string_split(x_ssid, ':')[2], '[+-]?[0-9]+')
                        AND regexp_full_match(string_split(x_ssid, ':')[3], '[+-]?[0-9]+')
                        AND try_cast(string_split(x_ssid, ':')[2] AS BIGINT) IS NOT NULL
                        AND try_cast(string_split(x_ssid, ':')[3] AS BIGINT) IS NOT NULL) THEN 'bad_session_key'
              WHEN NOT (t_st IN ('UBIGINT', 'BIGINT') AND coalesce(try_cast(x_st AS BIGINT) BETWEEN 0 AND 253402300799, false)
                        AND t_revenue IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                        AND coalesce(isfinite(try_cast(x_revenue AS DOUBLE)), false)
                        AND try_cast(string_split(x_ssid, ':')[2] AS INTEGER) IS NOT NULL
                        AND coalesce(try_cast(string_split(x_ssid, ':')[3] AS BIGINT) BETWEEN 0 AND 253402300799, false))
                   THEN 'bad_value'
         END AS reason
  FROM o_typed
),
f_checked AS (
  SELECT *,
         CASE WHEN NOT is_obj THEN 'malformed_json'
              WHEN coalesce(t_st, 'NULL') = 'NULL' OR coalesce(t_ssid, 'NULL') = 'NULL'
                OR coalesce(t_f1, 'NULL') = 'NULL' OR coalesce(t_f2, 'NULL') = 'NULL'
                OR coalesce(t_f3, 'NULL') = 'NULL' OR coalesce(t_f4, 'NULL') = 'NULL' THEN 'missing_field'
              WHEN NOT (t_ssid = 'VARCHAR' AND len(string_split(x_ssid, ':')) = 3
                        AND regexp_full_match(string_split(x_ssid, ':')[2], '[+-]?[0-9]+')
                        AND regexp_full_match(string_split(x_ssid, ':')[3], '[+-]?[0-9]+')
                        AND try_cast(string_split(x_ssid, ':')[2] AS BIGINT) IS NOT NULL
                        AND try_cast(string_split(x_ssid, ':')[3] AS BIGINT) IS NOT NULL) THEN 'bad_session_key'
              WHEN NOT (t_st IN ('UBIGINT', 'BIGINT') AND coalesce(try_cast(x_st AS BIGINT) BETWEEN 0 AND 253402300799, false)
                        AND t_f1 IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND coalesce(isfinite(try_cast(x_f1 AS DOUBLE)), false)
                        AND t_f2 IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND coalesce(isfinite(try_cast(x_f2 AS DOUBLE)), false)
                        AND t_f3 IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND coalesce(isfinite(try_cast(x_f3 AS DOUBLE)), false)
                        AND t_f4 IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND coalesce(isfinite(try_cast(x_f4 AS DOUBLE)), false)
                        AND (coalesce(t_ad, 'NULL') = 'NULL'
                             OR (t_ad IN ('UBIGINT', 'BIGINT') AND try_cast(x_ad AS INTEGER) IS NOT NULL)
                             OR (t_ad = 'VARCHAR' AND regexp_full_match(x_ad, '[+-]?[0-9]+') AND try_cast(x_ad AS INTEGER) IS NOT NULL))
                        AND try_cast(string_split(x_ssid, ':')[2] AS INTEGER) IS NOT NULL
                        AND coalesce(try_cast(string_split(x_ssid, ':')[3] AS BIGINT) BETWEEN 0 AND 253402300799, false))
                   THEN 'bad_value'
         END AS reason
  FROM f_typed
),
clean_sessions AS (
  SELECT line_id, x_ssid AS ssid,
         CAST(string_split(x_ssid, ':')[2] AS INTEGER) AS site_id,
         CAST(x_st AS BIGINT) AS st_s,
         CAST(string_split(x_ssid, ':')[3] AS BIGINT) AS start_s,
         strftime(make_timestamp(CAST(x_st AS BIGINT) * 1000000), '%Y-%m-%d %H:00') AS st_hour,
         strftime(make_timestamp(CAST(string_split(x_ssid, ':')[3] AS BIGINT) * 1000000), '%Y-%m-%d %H:00') AS start_hour,
         CASE WHEN coalesce(t_browser, 'NULL') = 'NULL' THEN 'Unknown' ELSE x_browser END AS browser,
         CAST(x_gr AS INTEGER) AS gr, x_source AS source, received_at, file
  FROM s_checked WHERE reason IS NULL
),
clean_orders AS (
  SELECT line_id, x_ssid AS ssid,
         CAST(string_split(x_ssid, ':')[2] AS INTEGER) AS site_id,
         CAST(x_st AS BIGINT) AS st_s,
         CAST(string_split(x_ssid, ':')[3] AS BIGINT) AS start_s,
         strftime(make_timestamp(CAST(x_st AS BIGINT) * 1000000), '%Y-%m-%d %H:00') AS st_hour,
         strftime(make_timestamp(CAST(string_split(x_ssid, ':')[3] AS BIGINT) * 1000000), '%Y-%m-%d %H:00') AS start_hour,
         CAST(x_revenue AS DOUBLE) AS revenue, received_at, file
  FROM o_checked WHERE reason IS NULL
),
clean_features AS (
  SELECT line_id, x_ssid AS ssid,
         CAST(string_split(x_ssid, ':')[2] AS INTEGER) AS site_id,
         CAST(x_st AS BIGINT) AS st_s,
         CAST(string_split(x_ssid, ':')[3] AS BIGINT) AS start_s,
         strftime(make_timestamp(CAST(x_st AS BIGINT) * 1000000), '%Y-%m-%d %H:00') AS st_hour,
         strftime(make_timestamp(CAST(string_split(x_ssid, ':')[3] AS BIGINT) * 1000000), '%Y-%m-%d %H:00') AS start_hour,
         CASE WHEN coalesce(t_ad, 'NULL') = 'NULL' THEN -2 ELSE CAST(x_ad AS INTEGER) END AS ad,
         CAST(x_f1 AS DOUBLE) AS feature1, CAST(x_f2 AS DOUBLE) AS feature2,
         CAST(x_f3 AS DOUBLE) AS feature3, CAST(x_f4 AS DOUBLE) AS feature4,
         coalesce(t_ad, 'NULL') <> 'NULL' AS ad_given, received_at, file
  FROM f_checked WHERE reason IS NULL
),
rejects AS (
  SELECT 'sessions' AS log, line_id, line, reason FROM s_checked WHERE reason IS NOT NULL
  UNION ALL SELECT 'orders', line_id, line, reason FROM o_checked WHERE reason IS NOT NULL
  UNION ALL SELECT 'features', line_id, line, reason FROM f_checked WHERE reason IS NOT NULL
),
-- One row per session key: the row first by (st_s, gr, browser, source).
kept_sessions AS (
  SELECT ssid, site_id, st_s, start_s, st_hour, start_hour, browser, gr, source
  FROM (SELECT *, row_number() OVER (PARTITION BY ssid ORDER BY st_s, gr, browser, source) AS rn
        FROM clean_sessions) t
  WHERE rn = 1
),
-- Per session: the chosen ad and feature-row count, order count and revenue.
facts AS (
  SELECT k.*,
         coalesce(a.ad, -3) AS ad, coalesce(a.n_features, 0) AS n_features,
         coalesce(o.transactions, 0) AS transactions,
         coalesce(o.revenue_cents, CAST(0 AS DECIMAL(38,2))) AS revenue_cents,
         coalesce(o.revenue_cents, CAST(0 AS DECIMAL(38,2))) > 0 AS converted
  FROM kept_sessions k
  LEFT JOIN (SELECT ssid, CAST(count(*) AS BIGINT) AS n_features,
                    arg_min(ad, (st_s, ad)) AS ad
             FROM clean_features GROUP BY ssid) a USING (ssid)
  LEFT JOIN (SELECT ssid, CAST(count(*) AS BIGINT) AS transactions,
                    sum(CAST(revenue AS DECIMAL(38,2))) AS revenue_cents
             FROM clean_orders GROUP BY ssid) o USING (ssid)
),
