c AS (SELECT site_id, start_hour, count(*) AS sessions FROM kept_sessions GROUP BY 1, 2),
p AS (
  SELECT a.site_id, a.start_hour, a.sessions,
         avg(b.sessions) AS peer_mean, stddev_samp(b.sessions) AS peer_sd
  FROM c a LEFT JOIN c b
    ON b.site_id = a.site_id AND substr(b.start_hour, 12, 2) = substr(a.start_hour, 12, 2) AND b.start_hour <> a.start_hour
  GROUP BY 1, 2, 3
)
SELECT site_id, start_hour, CAST(sessions AS BIGINT) AS sessions, peer_mean, peer_sd,
       CASE WHEN peer_sd > 0 THEN (sessions - peer_mean) / peer_sd END AS z,
       coalesce(abs(CASE WHEN peer_sd > 0 THEN (sessions - peer_mean) / peer_sd END) > 3, false) AS flagged
FROM p
