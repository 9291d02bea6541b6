SELECT CAST(5 - (grouping(start_hour) + grouping(site_id) + grouping(gr) + grouping(ad) + grouping(browser)) AS INTEGER) AS level,
       start_hour, site_id, gr, ad, browser,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS conversions,
       CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue_cents) AS DOUBLE) AS revenue
FROM facts
GROUP BY ROLLUP (start_hour, site_id, gr, ad, browser)
