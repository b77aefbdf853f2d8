WITH cells AS (
    SELECT * FROM ${reports_with_region}
    WHERE COLUMNS(* EXCLUDE (osservazione)) IS NOT NULL AND eta = 'Totale' AND sesso IN ('Maschi', 'Femmine')
    QUALIFY row_number() OVER (
        PARTITION BY upper(trim(territorio, ' ')), indicatore, tipo_di_delitto, sesso, time_period
        ORDER BY importato_il DESC, osservazione DESC NULLS LAST
    ) = 1
)
SELECT regione, indicatore, tipo_di_delitto, sesso, time_period,
       coalesce(
           sum(osservazione) FILTER (geo_level = 'regione'), sum(osservazione) FILTER (geo_level = 'provincia')
       )::BIGINT AS numero_denunce,
       if(bool_or(geo_level = 'regione'), 'regione', 'province') AS basis,
       (count(*) FILTER (geo_level = 'provincia'))::INT AS n_provinces
FROM cells
WHERE osservazione IS NOT NULL
GROUP BY ALL
