SELECT territorio AS regione, sesso, motivi_della_chiamata, time_period, osservazione AS numero_chiamate,
       count(*) AS n_rows
FROM ${calls_on_victim_keys}
WHERE territorio IN (SELECT regione FROM mapping_territori)
  AND (ids_sesso IS NULL OR ids_motivi_chiamata IS NULL OR ids_anno IS NULL)
GROUP BY ALL
