long AS (
  UNPIVOT (SELECT site_id, strftime(make_timestamp(st_s * 1000000), '%Y-%m-%d') AS day, feature1, feature2, feature3, feature4 FROM clean_features)
  ON feature1, feature2, feature3, feature4 INTO NAME feature VALUE v
),
daily AS (
  SELECT site_id, day, feature, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) < max(v) AS varies
  FROM long GROUP BY ALL
),
first AS (SELECT * FROM daily WHERE (site_id, day) IN (SELECT (site_id, min(day)) FROM daily GROUP BY site_id))
SELECT d.site_id, d.day, d.feature, d.n, d.mean, d.sd, f.mean AS first_mean, f.sd AS first_sd,
       CASE WHEN f.varies THEN (d.mean - f.mean) / f.sd END AS shift,
       coalesce(abs(CASE WHEN f.varies THEN (d.mean - f.mean) / f.sd END) > 0.5, false) AS flagged
FROM daily d JOIN first f USING (site_id, feature)
ORDER BY d.site_id, d.day, d.feature
