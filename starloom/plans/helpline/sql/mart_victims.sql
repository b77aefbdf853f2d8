SELECT dense_rank() OVER (ORDER BY territorio NULLS LAST) AS ids_territorio, territorio,
       dense_rank() OVER (ORDER BY sesso NULLS LAST) AS ids_sesso, sesso,
       dense_rank() OVER (ORDER BY motivi_della_chiamata NULLS LAST) AS ids_motivi_chiamata,
       motivi_della_chiamata,
       dense_rank() OVER (ORDER BY time_period NULLS LAST) AS ids_anno, time_period,
       osservazione AS numero_chiamate
FROM lt_vittime
QUALIFY territorio IS NOT NULL AND sesso IS NOT NULL
    AND motivi_della_chiamata IS NOT NULL AND time_period IS NOT NULL
