-- The plain three-way join: every order row meets every feature row of its
-- session, so a session with m feature rows counts its orders m times.
joined AS (
  SELECT k.ssid, o.revenue
  FROM kept_sessions k
  LEFT JOIN clean_features f ON f.ssid = k.ssid
  LEFT JOIN clean_orders o ON o.ssid = k.ssid
),
per_session AS (
  SELECT ssid, count(revenue) AS tx, coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS rev
  FROM joined GROUP BY ssid
)
SELECT f.start_hour, f.site_id, f.gr, f.ad, f.browser,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE f.converted) AS BIGINT) AS conversions,
       CAST(sum(p.tx) AS BIGINT) AS transactions,
       CAST(sum(p.rev) AS DOUBLE) AS revenue
FROM facts f JOIN per_session p USING (ssid)
GROUP BY f.start_hour, f.site_id, f.gr, f.ad, f.browser
ORDER BY 1, 2, 3, 4, 5
