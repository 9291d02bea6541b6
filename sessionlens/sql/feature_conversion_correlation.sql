per AS (
  SELECT k.ssid, avg(f.feature1) AS x1, avg(f.feature2) AS x2, avg(f.feature3) AS x3, avg(f.feature4) AS x4,
         CASE WHEN any_value(k.converted) THEN 1.0 ELSE 0.0 END AS y
  FROM facts k JOIN clean_features f ON f.ssid = k.ssid GROUP BY k.ssid
)
SELECT 'feature1' AS feature, CAST(count(*) AS BIGINT) AS sessions,
       CASE WHEN var_samp(x1) > 0 AND var_samp(y) > 0 THEN corr(x1, y) END AS correlation FROM per
UNION ALL SELECT 'feature2', count(*), CASE WHEN var_samp(x2) > 0 AND var_samp(y) > 0 THEN corr(x2, y) END FROM per
UNION ALL SELECT 'feature3', count(*), CASE WHEN var_samp(x3) > 0 AND var_samp(y) > 0 THEN corr(x3, y) END FROM per
UNION ALL SELECT 'feature4', count(*), CASE WHEN var_samp(x4) > 0 AND var_samp(y) > 0 THEN corr(x4, y) END FROM per
