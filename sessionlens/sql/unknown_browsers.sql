SELECT CAST(count(*) FILTER (WHERE browser = 'Unknown') AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS total,
       CAST(round(CAST(count(*) FILTER (WHERE browser = 'Unknown') AS DECIMAL(38,0)) * 100 / nullif(count(*), 0), 2) AS DOUBLE) AS pct
FROM clean_sessions
