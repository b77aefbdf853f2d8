SELECT row_number() OVER (
           ORDER BY territorio NULLS LAST, indicatore NULLS LAST, tipo_di_delitto NULLS LAST, sesso NULLS LAST,
                    eta NULLS LAST, time_period NULLS LAST, osservazione NULLS LAST, importato_il
       ) AS ids,
       *
FROM lt_denunce_delitti
