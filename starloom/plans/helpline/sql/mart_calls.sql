SELECT ids_regione, regione, ids_sesso, sesso, ids_motivi_chiamata, motivi_della_chiamata,
       ids_anno, time_period, osservazione AS numero_chiamate, 'landing' AS source_system
FROM ${calls_on_victim_keys}
JOIN ${replace_regions} ON regione = territorio
WHERE ids_sesso IS NOT NULL AND ids_motivi_chiamata IS NOT NULL AND ids_anno IS NOT NULL
