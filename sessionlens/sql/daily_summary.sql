SELECT substr(start_hour, 1, 10) AS start_date, site_id, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT split_part(ssid, ':', 1)) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS conversions,
       CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue_cents) AS DOUBLE) AS revenue
FROM facts GROUP BY 1, 2
