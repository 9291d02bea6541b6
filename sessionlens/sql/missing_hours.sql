grid AS (
  SELECT CAST(s AS INTEGER) AS site_id, strftime(TIMESTAMP '2024-03-06 00:00:00' + h * INTERVAL 1 HOUR, '%Y-%m-%d %H:00') AS hour
  FROM (SELECT range + 1 AS s FROM range(4)) r1, (SELECT range AS h FROM range(168)) r2
)
SELECT site_id, hour FROM grid
WHERE NOT EXISTS (SELECT 1 FROM kept_sessions k WHERE k.site_id = grid.site_id AND k.start_hour = grid.hour)
