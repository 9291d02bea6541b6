report AS (
  SELECT start_hour, site_id, gr, ad, browser, count(*) AS sessions, count(*) FILTER (WHERE converted) AS conversions,
         CAST(sum(transactions) AS BIGINT) AS transactions, sum(revenue_cents) AS cents, lower(trim(browser, ' ')) AS browser_key
  FROM facts
  GROUP BY ALL
),
folded AS (
  SELECT start_hour, site_id, gr, ad, lower(trim(browser, ' ')) AS browser_key, count(*) AS sessions,
         count(*) FILTER (WHERE converted) AS conversions, CAST(sum(transactions) AS BIGINT) AS transactions, sum(revenue_cents) AS cents
  FROM facts
  GROUP BY ALL
)
SELECT r.start_hour, r.site_id, r.gr, r.ad, r.browser, r.sessions, r.conversions, r.transactions, CAST(r.cents AS DOUBLE) AS revenue,
       r.browser_key, f.sessions AS key_sessions, f.conversions AS key_conversions, f.transactions AS key_transactions,
       CAST(f.cents AS DOUBLE) AS key_revenue
FROM report r JOIN folded f USING (start_hour, site_id, gr, ad, browser_key)
ORDER BY r.start_hour, r.site_id, r.gr, r.ad, r.browser
