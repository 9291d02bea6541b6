ev AS (SELECT DISTINCT ssid, event, (st_s, seq) AS moment FROM clean_events),
a1 AS (SELECT ssid, min(moment) AS moment FROM ev WHERE event = 'product' GROUP BY ssid),
a2 AS (SELECT e.ssid, min(e.moment) AS moment FROM ev e JOIN a1 p ON e.ssid = p.ssid AND e.moment > p.moment WHERE event = 'cart' GROUP BY e.ssid),
a3 AS (SELECT e.ssid, min(e.moment) AS moment FROM ev e JOIN a2 p ON e.ssid = p.ssid AND e.moment > p.moment WHERE event = 'checkout' GROUP BY e.ssid),
a4 AS (SELECT e.ssid, min(e.moment) AS moment FROM ev e JOIN a3 p ON e.ssid = p.ssid AND e.moment > p.moment WHERE event = 'purchase' GROUP BY e.ssid),
reached AS (
  SELECT k.site_id, k.gr, a1.moment[1] AS t1, a2.moment[1] AS t2, a3.moment[1] AS t3, a4.moment[1] AS t4
  FROM kept_sessions k LEFT JOIN a1 USING (ssid) LEFT JOIN a2 USING (ssid) LEFT JOIN a3 USING (ssid) LEFT JOIN a4 USING (ssid)
),
totals AS (
  SELECT site_id, gr, count(*) AS n0, count(t1) AS n1, count(t2) AS n2, count(t3) AS n3, count(t4) AS n4,
         avg(t2 - t1) AS s2, avg(t3 - t2) AS s3, avg(t4 - t3) AS s4
  FROM reached GROUP BY site_id, gr
)
SELECT site_id, gr, 1 AS step, 'product' AS event, n1 AS sessions, n1 / nullif(n0, 0) AS step_rate, CAST(NULL AS DOUBLE) AS avg_seconds FROM totals
UNION ALL SELECT site_id, gr, 2, 'cart', n2, n2 / nullif(n1, 0), s2 FROM totals
UNION ALL SELECT site_id, gr, 3, 'checkout', n3, n3 / nullif(n2, 0), s3 FROM totals
UNION ALL SELECT site_id, gr, 4, 'purchase', n4, n4 / nullif(n3, 0), s4 FROM totals
