spans AS (
  SELECT f.site_id, f.converted, f.revenue_cents,
         greatest((SELECT max(s.st_s) FROM clean_sessions s WHERE s.ssid = f.ssid),
                  (SELECT max(r.st_s) FROM clean_features r WHERE r.ssid = f.ssid)) - f.start_s AS span
  FROM facts f
)
SELECT site_id, CAST(floor(span / 60.0) AS BIGINT) AS minutes, count(*) AS sessions, count(*) FILTER (WHERE converted) AS conversions,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate, CAST(sum(revenue_cents) AS DOUBLE) AS revenue
FROM spans
GROUP BY ALL
ORDER BY site_id, minutes
