SELECT strftime(timezone('America/Chicago', to_timestamp(start_s)), '%Y-%m-%d %H:00') AS start_hour,
       site_id, gr, ad, browser,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS conversions,
       CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue_cents) AS DOUBLE) AS revenue
FROM facts
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1, 2, 3, 4, 5
