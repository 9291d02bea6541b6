lost AS (
  SELECT ssid, site_id, start_s, start_hour FROM clean_orders
  UNION SELECT ssid, site_id, start_s, start_hour FROM clean_features
  UNION SELECT ssid, site_id, start_s, start_hour FROM clean_events
),
-- Every lost session with every session of its visitor.
ranked AS (
  SELECT l.ssid, k.browser, k.ssid AS browser_ssid,
         row_number() OVER (PARTITION BY l.ssid ORDER BY abs(k.start_s - l.start_s), k.start_s, k.ssid) AS place
  FROM lost l JOIN kept_sessions k ON string_split(l.ssid, ':')[1] = string_split(k.ssid, ':')[1]
  WHERE k.browser <> 'Unknown'
)
SELECT l.ssid, l.site_id, l.start_hour, coalesce(a.ad, -3) AS ad, coalesce(r.browser, 'Unknown') AS browser, r.browser_ssid,
       coalesce(o.transactions, 0) AS transactions, coalesce(CAST(o.cents AS DOUBLE), 0) AS revenue, coalesce(o.cents > 0, false) AS converted
FROM lost l
LEFT JOIN (SELECT * FROM ranked WHERE place = 1) r USING (ssid)
LEFT JOIN (SELECT ssid, arg_min(ad, (st_s, ad)) AS ad FROM clean_features GROUP BY ssid) a USING (ssid)
LEFT JOIN (SELECT ssid, count(*) AS transactions, sum(CAST(revenue AS DECIMAL(38,2))) AS cents FROM clean_orders GROUP BY ssid) o USING (ssid)
WHERE l.ssid NOT IN (SELECT ssid FROM clean_sessions)
