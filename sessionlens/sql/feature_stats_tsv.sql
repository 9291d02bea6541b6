s AS (
  SELECT site_id, ad,
         avg(feature1) AS mean1, stddev_samp(feature1) AS sd1,
         avg(feature2) AS mean2, stddev_samp(feature2) AS sd2,
         avg(feature3) AS mean3, stddev_samp(feature3) AS sd3,
         avg(feature4) AS mean4, stddev_samp(feature4) AS sd4
  FROM clean_features GROUP BY site_id, ad
)
SELECT site_id, ad, round(mean1, 14) AS mean1, round(sd1, 14) AS sd1, round(mean2, 1) AS mean2, round(sd2, 1) AS sd2,
       round(mean3, 14) AS mean3, round(sd3, 14) AS sd3, round(mean4, 14) AS mean4, round(sd4, 14) AS sd4
FROM s ORDER BY site_id, ad
