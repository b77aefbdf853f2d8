WITH cells AS (
    SELECT upper(trim(territorio, ' ')) AS place, indicatore, tipo_di_delitto, time_period, osservazione
    FROM lt_denunce_delitti
    WHERE COLUMNS(* EXCLUDE (osservazione)) IS NOT NULL AND sesso = 'Totale' AND eta = 'Totale'
    QUALIFY row_number() OVER (
        PARTITION BY place, indicatore, tipo_di_delitto, time_period
        ORDER BY importato_il DESC, osservazione DESC NULLS LAST
    ) = 1
),
population AS (
    SELECT upper(trim(territorio, ' ')) AS place, time_period, max(osservazione) AS residents
    FROM lt_popolazione
    WHERE sesso = 'Totale' AND eta = 'Totale'
    GROUP BY ALL
)
SELECT place AS territorio, indicatore, tipo_di_delitto, time_period, osservazione AS numero_denunce,
       residents, if(residents > 0, 100000 * osservazione::DOUBLE / residents, NULL) AS rate
FROM cells
LEFT JOIN population USING (place, time_period)
