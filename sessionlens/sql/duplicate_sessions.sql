SELECT CAST((SELECT count(*) FROM (SELECT ssid FROM clean_sessions GROUP BY ssid HAVING count(*) > 1) t) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) - count(DISTINCT ssid) FROM clean_sessions) AS BIGINT) AS surplus_rows
