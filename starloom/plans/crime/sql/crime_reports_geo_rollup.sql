SELECT indicatore, time_period,
       CASE grouping(nome_area, regione, territorio)
           WHEN 0 THEN 'provincia' WHEN 1 THEN 'regione' WHEN 3 THEN 'area' ELSE 'nazione'
       END AS geo_level,
       nome_area, regione, territorio AS provincia,
       count(*) AS n_cells, sum(osservazione)::BIGINT AS numero_denunce
FROM ${crime_reports_upsert}
JOIN mapping_territori USING (territorio)
WHERE COLUMNS(*) IS NOT NULL AND sesso = 'Totale' AND eta = 'Totale'
GROUP BY indicatore, time_period, ROLLUP (nome_area, regione, territorio)
