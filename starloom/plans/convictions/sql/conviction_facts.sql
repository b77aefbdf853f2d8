-- Every conviction row that has an offence, a year and a sex other than the total, with their keys.
SELECT territorio, tipo_di_reato, time_period, ids_reato, ids_sesso, ids_anno, osservazione AS numero_condanne
FROM lt_condanne_reati_violenti
JOIN (
    SELECT DISTINCT tipo_di_reato, dense_rank() OVER (ORDER BY tipo_di_reato NULLS LAST) AS ids_reato
    FROM lt_condanne_reati_violenti
) USING (tipo_di_reato)
JOIN (
    SELECT DISTINCT sesso, dense_rank() OVER (ORDER BY sesso) AS ids_sesso
    FROM lt_condanne_reati_violenti
    WHERE sesso <> 'Totale'
) USING (sesso)
JOIN ${conviction_year_dimension} ON anno = time_period
