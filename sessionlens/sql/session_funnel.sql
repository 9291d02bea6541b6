SELECT site_id, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE n_features > 0) AS BIGINT) AS with_features,
       CAST(count(*) FILTER (WHERE transactions > 0) AS BIGINT) AS with_orders,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS converted
FROM facts GROUP BY site_id
