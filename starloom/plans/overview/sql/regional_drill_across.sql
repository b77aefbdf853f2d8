WITH cells AS (
    SELECT territorio, sesso, time_period, numero_chiamate AS chiamate FROM ${current_calls}
    UNION ALL BY NAME
    SELECT territorio, sesso, time_period, max(osservazione) AS vittime
    FROM lt_vittime
    WHERE COLUMNS(* EXCLUDE (osservazione)) IS NOT NULL
    GROUP BY territorio, sesso, motivi_della_chiamata, time_period
    UNION ALL BY NAME
    SELECT territorio, sesso, time_period, osservazione AS denunce
    FROM ${crime_reports_upsert}
    WHERE COLUMNS(* EXCLUDE (osservazione)) IS NOT NULL AND eta = 'Totale'
    UNION ALL BY NAME
    SELECT territorio, sesso, time_period, max(osservazione) AS condanne
    FROM lt_condanne_reati_violenti
    WHERE COLUMNS(* EXCLUDE (osservazione)) IS NOT NULL
    GROUP BY territorio, sesso, tipo_di_reato, time_period
)
SELECT territorio AS regione, time_period, sum(chiamate)::BIGINT AS chiamate, sum(vittime)::BIGINT AS vittime,
       sum(denunce)::BIGINT AS denunce, sum(condanne)::BIGINT AS condanne,
       sum(condanne) / nullif(sum(denunce), 0) AS condanne_per_denuncia
FROM cells
WHERE sesso = 'Totale' AND territorio IN (SELECT regione FROM mapping_territori)
GROUP BY territorio, time_period
