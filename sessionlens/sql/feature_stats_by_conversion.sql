SELECT k.site_id, k.converted, CAST(count(DISTINCT f.ssid) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS feature_rows,
       avg(f.feature1) AS mean1, avg(f.feature2) AS mean2, avg(f.feature3) AS mean3, avg(f.feature4) AS mean4
FROM clean_features f JOIN facts k ON k.ssid = f.ssid
GROUP BY k.site_id, k.converted
