SELECT gr, ad, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS conversions,
       CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue_cents) AS DOUBLE) AS revenue,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate,
       CAST(sum(revenue_cents) AS DOUBLE) / count(*) AS revenue_per_session
FROM facts GROUP BY gr, ad
