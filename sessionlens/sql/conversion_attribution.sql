visits AS (
  SELECT ssid, string_split(ssid, ':')[1] AS visitor, site_id, start_s, converted, revenue_cents,
         CASE WHEN regexp_matches(lower(trim(source, ' ')), 'https?://')
              THEN regexp_extract(lower(trim(source, ' ')), 'https?://([^/?#:]*)', 1) ELSE lower(trim(source, ' ')) END AS channel
  FROM facts
),
-- Every converted session with each of its touches.
touches AS (
  SELECT t.channel, c.ssid = t.ssid AS is_last, c.revenue_cents AS cents,
         row_number() OVER (PARTITION BY c.ssid ORDER BY t.start_s, t.ssid) = 1 AS is_first,
         count(*) OVER (PARTITION BY c.ssid) AS n
  FROM visits c JOIN visits t ON c.visitor = t.visitor AND c.site_id = t.site_id AND (t.start_s, t.ssid) <= (c.start_s, c.ssid)
  WHERE c.converted
),
credit AS (
  SELECT channel, count(*) FILTER (WHERE is_first) AS first_n, count(*) FILTER (WHERE is_last) AS last_n,
         sum(cents) FILTER (WHERE is_first) AS first_c, sum(cents) FILTER (WHERE is_last) AS last_c, sum(CAST(cents AS DOUBLE) / n) AS shared
  FROM touches GROUP BY channel
)
SELECT channel, v.sessions, coalesce(first_n, 0), coalesce(last_n, 0), coalesce(CAST(first_c AS DOUBLE), 0),
       coalesce(CAST(last_c AS DOUBLE), 0), coalesce(shared, 0)
FROM (SELECT channel, count(*) AS sessions FROM visits GROUP BY channel) v LEFT JOIN credit USING (channel)
