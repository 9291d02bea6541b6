seen AS (
  SELECT DISTINCT site_id, split_part(page, '?', 1) AS product, split_part(ssid, ':', 1) AS visitor
  FROM clean_events WHERE event = 'product'
),
viewers AS (SELECT site_id, product, count(*) AS n FROM seen GROUP BY ALL),
pairs AS (
  SELECT a.site_id, a.product, b.product AS other, count(*) AS shared
  FROM seen a JOIN seen b ON a.site_id = b.site_id AND a.visitor = b.visitor AND a.product <> b.product GROUP BY ALL
),
scored AS (
  SELECT p.*, p.shared / (a.n + b.n - p.shared) AS score
  FROM pairs p JOIN viewers a ON p.site_id = a.site_id AND p.product = a.product
  JOIN viewers b ON p.site_id = b.site_id AND p.other = b.product
)
SELECT site_id, product, CAST(row_number() OVER (PARTITION BY site_id, product ORDER BY score DESC, other) AS INTEGER) AS rank, other, shared, score
FROM scored QUALIFY rank <= 10
