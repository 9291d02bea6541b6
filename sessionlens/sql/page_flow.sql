ev AS (SELECT DISTINCT site_id, ssid, st_s, seq, event, page FROM clean_events),
steps AS (
  SELECT site_id, ssid, page, lag(page) OVER w AS before, row_number() OVER w AS i, count(*) OVER (PARTITION BY ssid) AS n
  FROM ev WINDOW w AS (PARTITION BY ssid ORDER BY st_s, seq, event, page)
),
moves AS (
  SELECT site_id, ssid, before AS from_page, page AS to_page FROM steps
  UNION ALL SELECT site_id, ssid, page, NULL FROM steps WHERE i = n
)
SELECT site_id, from_page, to_page, count(*) AS moves, count(DISTINCT ssid) AS visits
FROM moves GROUP BY site_id, from_page, to_page
