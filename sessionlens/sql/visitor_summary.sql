SELECT split_part(ssid, ':', 1) AS visitor, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT site_id) AS BIGINT) AS sites,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS converted,
       CAST(sum(revenue_cents) AS DOUBLE) AS revenue,
       min(start_s) AS first_start_s, max(start_s) AS last_start_s
FROM facts GROUP BY 1
