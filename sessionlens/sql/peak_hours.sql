h AS (SELECT site_id, start_hour, count(*) AS sessions, sum(revenue_cents) AS rev FROM facts GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY rev DESC, start_hour) AS rank FROM h)
SELECT site_id, CAST(rank AS INTEGER) AS rank, start_hour, CAST(sessions AS BIGINT) AS sessions, CAST(rev AS DOUBLE) AS revenue
FROM r WHERE rank <= 3
