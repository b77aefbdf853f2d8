SELECT regione, geo_level, count(*) AS n_rows, sum(osservazione)::BIGINT AS total
FROM ${reports_with_region}
GROUP BY ALL
