SELECT start_hour, site_id, gr, CAST(ad AS VARCHAR) AS ad, rtrim(browser, ' ') AS browser,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS conversions,
       CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(round(sum(revenue_cents), 2) AS DOUBLE) AS revenue
FROM facts
GROUP BY start_hour, site_id, gr, ad, rtrim(browser, ' ')
