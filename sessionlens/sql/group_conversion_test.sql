c AS (
  SELECT site_id,
         count(*) FILTER (WHERE gr = 1) AS n1, count(*) FILTER (WHERE gr = 1 AND converted) AS c1,
         count(*) FILTER (WHERE gr = 2) AS n2, count(*) FILTER (WHERE gr = 2 AND converted) AS c2
  FROM facts GROUP BY site_id HAVING count(*) FILTER (WHERE gr IN (1, 2)) > 0
),
r AS (
  SELECT *, CASE WHEN n1 > 0 THEN c1 / n1 END AS rate_1, CASE WHEN n2 > 0 THEN c2 / n2 END AS rate_2,
         CASE WHEN n1 > 0 AND n2 > 0 THEN sqrt(((c1 + c2) / (n1 + n2)) * (1 - (c1 + c2) / (n1 + n2)) * (1.0 / n1 + 1.0 / n2)) END AS denom
  FROM c
)
SELECT site_id, CAST(n1 AS BIGINT) AS sessions_1, CAST(c1 AS BIGINT) AS conversions_1, rate_1,
       CAST(n2 AS BIGINT) AS sessions_2, CAST(c2 AS BIGINT) AS conversions_2, rate_2,
       rate_2 - rate_1 AS diff, CASE WHEN denom > 0 THEN (rate_2 - rate_1) / denom END AS z
FROM r
