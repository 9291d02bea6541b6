SELECT ssid, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT gr) AS BIGINT) AS n_gr
FROM clean_sessions GROUP BY ssid HAVING count(DISTINCT gr) > 1
