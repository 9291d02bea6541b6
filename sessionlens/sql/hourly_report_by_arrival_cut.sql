cuts AS (SELECT DISTINCT published_at AS cut FROM published_report),
kept AS (
  SELECT cut, s.* FROM cuts JOIN clean_sessions s ON s.received_at <= cut
  QUALIFY row_number() OVER (PARTITION BY cut, ssid ORDER BY st_s, gr, browser, source) = 1
),
ads AS (SELECT cut, ssid, arg_min(ad, (st_s, ad)) AS ad FROM cuts JOIN clean_features f ON f.received_at <= cut GROUP BY cut, ssid),
paid AS (
  SELECT cut, ssid, count(*) AS n, sum(CAST(revenue AS DECIMAL(38,2))) AS cents
  FROM cuts JOIN clean_orders o ON o.received_at <= cut GROUP BY cut, ssid
)
SELECT cut, start_hour, site_id, gr, coalesce(ad, -3) AS ad, browser, count(*) AS sessions,
       count(*) FILTER (WHERE cents > 0) AS conversions, CAST(coalesce(sum(n), 0) AS BIGINT) AS transactions,
       CAST(coalesce(sum(cents), 0) AS DOUBLE) AS revenue
FROM kept LEFT JOIN ads USING (cut, ssid) LEFT JOIN paid USING (cut, ssid)
GROUP BY cut, start_hour, site_id, gr, coalesce(ad, -3), browser
