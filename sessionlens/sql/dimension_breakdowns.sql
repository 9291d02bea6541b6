d AS (
  SELECT 'start_hour' AS dimension, start_hour AS value, converted, transactions, revenue_cents FROM facts
  UNION ALL SELECT 'source', source, converted, transactions, revenue_cents FROM facts
  UNION ALL SELECT 'ad', CAST(ad AS VARCHAR), converted, transactions, revenue_cents FROM facts
  UNION ALL SELECT 'site_id', CAST(site_id AS VARCHAR), converted, transactions, revenue_cents FROM facts
  UNION ALL SELECT 'browser', browser, converted, transactions, revenue_cents FROM facts
)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS conversions,
       CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue_cents) AS DOUBLE) AS revenue,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate,
       CAST(sum(revenue_cents) AS DOUBLE) / count(*) AS revenue_per_session
FROM d GROUP BY 1, 2
