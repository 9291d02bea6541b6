visits AS (
  SELECT string_split(ssid, ':')[1] AS visitor, CAST(make_timestamp(start_s * 1000000) AS DATE) AS date, converted, revenue_cents
  FROM facts
),
cohorts AS (SELECT visitor, min(date) AS first FROM visits GROUP BY visitor)
SELECT strftime(first, '%Y-%m-%d') AS cohort_date, CAST(date - first AS INTEGER) AS day, any_value(size) AS cohort_visitors,
       count(DISTINCT visitor) AS visitors, count(DISTINCT visitor) / any_value(size) AS retention,
       count(*) AS sessions, count(*) FILTER (WHERE converted) AS conversions, CAST(sum(revenue_cents) AS DOUBLE) AS revenue
FROM visits JOIN cohorts USING (visitor)
JOIN (SELECT first, count(*) AS size FROM cohorts GROUP BY first) USING (first)
GROUP BY first, date
ORDER BY cohort_date, day
