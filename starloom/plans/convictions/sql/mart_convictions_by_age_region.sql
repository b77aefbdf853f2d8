WITH flagged AS (
    SELECT *, eta_del_condannato_al_momento_del_reato AS eta,
           territorio IN (SELECT regione FROM mapping_territori) AS is_region
    FROM lt_condanne
)
SELECT dense_rank() OVER (PARTITION BY is_region ORDER BY territorio) AS ids_regione,
       dense_rank() OVER (ORDER BY tipo_di_reato NULLS LAST) AS ids_reato,
       dense_rank() OVER (PARTITION BY eta <> 'Totale' ORDER BY eta) AS ids_eta_c,
       dense_rank() OVER (PARTITION BY sesso <> 'Totale' ORDER BY sesso) AS ids_sesso,
       dense_rank() OVER (ORDER BY time_period NULLS LAST) AS ids_anno,
       numero_condanne
FROM flagged
QUALIFY is_region AND eta <> 'Totale' AND sesso <> 'Totale'
    AND tipo_di_reato IS NOT NULL AND time_period IS NOT NULL
