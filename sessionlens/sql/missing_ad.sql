SELECT CAST(count(*) FILTER (WHERE NOT ad_given) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS total,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(round(CAST(count(*) FILTER (WHERE NOT ad_given) AS DECIMAL(38,0)) * 100 / count(*), 2) AS DOUBLE) END AS pct
FROM clean_features
