fresh AS (
  SELECT start_hour, site_id, gr, ad, rtrim(browser, ' ') AS browser,
         CAST(count(*) AS BIGINT) AS sessions,
         CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS conversions,
         CAST(sum(transactions) AS BIGINT) AS transactions,
         CAST(round(sum(revenue_cents), 2) AS DOUBLE) AS revenue
  FROM facts GROUP BY start_hour, site_id, gr, ad, rtrim(browser, ' ')
),
old AS (SELECT DISTINCT ON (start_hour, site_id, gr, ad, browser) * FROM published_report)
SELECT coalesce(o.start_hour, n.start_hour) AS start_hour, coalesce(o.site_id, n.site_id) AS site_id,
       coalesce(o.gr, n.gr) AS gr, coalesce(o.ad, n.ad) AS ad, coalesce(o.browser, n.browser) AS browser,
       CASE WHEN o.start_hour IS NULL THEN 'added' WHEN n.start_hour IS NULL THEN 'removed'
            WHEN o.sessions <> n.sessions OR o.conversions <> n.conversions OR o.transactions <> n.transactions
              OR round(o.revenue, 2) <> round(n.revenue, 2) THEN 'changed' ELSE 'same' END AS status,
       o.sessions AS old_sessions, n.sessions AS new_sessions,
       o.transactions AS old_transactions, n.transactions AS new_transactions,
       o.revenue AS old_revenue, n.revenue AS new_revenue
FROM old o FULL OUTER JOIN fresh n
  ON o.start_hour = n.start_hour AND o.site_id = n.site_id AND o.gr = n.gr AND o.ad = n.ad AND o.browser = n.browser
