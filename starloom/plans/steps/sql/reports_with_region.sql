SELECT reports.*, geo_level, regione
FROM lt_denunce_delitti AS reports
JOIN ${territory_levels} ON spelling = upper(trim(territorio, ' '))
WHERE regione IS NOT NULL
