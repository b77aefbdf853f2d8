WITH cells AS (
    SELECT territorio, indicatore, tipo_di_delitto, time_period, count(DISTINCT importato_il) AS n_imports,
           first(osservazione ORDER BY importato_il DESC, osservazione DESC NULLS LAST) AS figure
    FROM lt_denunce_delitti
    WHERE COLUMNS(* EXCLUDE (osservazione)) IS NOT NULL AND sesso = 'Totale' AND eta = 'Totale'
    GROUP BY ALL
)
SELECT territorio, indicatore, time_period, count(*) AS n_cells,
       count(*) FILTER (n_imports > 1) AS n_revised, sum(figure)::BIGINT AS numero_denunce
FROM cells
GROUP BY ALL
