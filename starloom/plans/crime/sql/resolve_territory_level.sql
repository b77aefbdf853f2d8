SELECT territorio, coalesce(geo_level, 'sconosciuto') AS geo_level, regione, count(*) AS n_rows
FROM lt_denunce_delitti
LEFT JOIN ${territory_levels} ON spelling = upper(trim(territorio, ' '))
GROUP BY ALL
