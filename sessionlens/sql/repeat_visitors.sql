v AS (
  SELECT split_part(ssid, ':', 1) AS visitor, count(*) AS sessions,
         count(*) FILTER (WHERE converted) AS converted, sum(revenue_cents) AS rev
  FROM facts GROUP BY 1
)
SELECT CAST(sessions AS BIGINT) AS sessions_per_visitor, CAST(count(*) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE converted >= 1) AS BIGINT) AS converting_visitors,
       CAST(coalesce(sum(rev) FILTER (WHERE converted >= 1), 0) AS DOUBLE) AS revenue
FROM v GROUP BY sessions ORDER BY sessions
