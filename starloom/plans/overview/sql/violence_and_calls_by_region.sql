WITH calls AS ${mart_calls},
answers AS (
    SELECT ids_regione, count(*) AS n_answered,
           avg(prefix(vittima_o_testimone_violenza_in_azienda, 'Sì')::INT) AS violence_share
    FROM ${questionnaire_staging}
    JOIN ${place_spellings} ON spelling = lower(provincia_domicilio)
    JOIN ${place_region_link} USING (ids_provincia)
    WHERE genere = 'Donna' AND regexp_matches(vittima_o_testimone_violenza_in_azienda, '^(Sì|No$)')
    GROUP BY ALL
), reasons AS (
    SELECT ids_regione, time_period, ids_motivi_chiamata, max(numero_chiamate) AS largest
    FROM calls WHERE sesso = 'Femmine' GROUP BY ALL
)
SELECT ids_regione, regione, coalesce(n_answered, 0) AS n_answered, violence_share, time_period, chiamate, residents,
       if(residents > 0, 100000 * chiamate::DOUBLE / residents, NULL) AS calls_per_100k
FROM (SELECT *, (SELECT max(time_period) FROM calls) AS time_period FROM ${replace_regions})
LEFT JOIN answers USING (ids_regione)
LEFT JOIN (
    SELECT ids_regione, time_period, sum(largest)::BIGINT AS chiamate FROM reasons GROUP BY ALL
) USING (ids_regione, time_period)
LEFT JOIN (
    SELECT territorio AS regione, time_period, max(osservazione) AS residents
    FROM lt_popolazione WHERE sesso = 'Femmine' AND eta = 'Totale' GROUP BY ALL
) USING (regione, time_period)
