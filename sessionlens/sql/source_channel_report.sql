named AS (
  SELECT *, CASE WHEN regexp_matches(lower(trim(source, ' ')), 'https?://')
                 THEN regexp_extract(lower(trim(source, ' ')), 'https?://([^/?#:]*)', 1) ELSE lower(trim(source, ' ')) END AS channel
  FROM facts
),
by_source AS (
  SELECT source, channel, count(*) AS sessions, count(*) FILTER (WHERE converted) AS conversions,
         CAST(sum(transactions) AS BIGINT) AS transactions, sum(revenue_cents) AS cents
  FROM named GROUP BY source, channel
)
SELECT source, channel, sessions, conversions, transactions, CAST(cents AS DOUBLE) AS revenue,
       CAST(sum(sessions) OVER c AS BIGINT), CAST(sum(conversions) OVER c AS BIGINT), CAST(sum(transactions) OVER c AS BIGINT),
       CAST(sum(cents) OVER c AS DOUBLE), sum(conversions) OVER c / sum(sessions) OVER c
FROM by_source WINDOW c AS (PARTITION BY channel)
