SELECT id_riga, durata_lavoro_in_azienda,
       coalesce(ids_durata_lavoro_in_azienda, -1) AS ids_durata_lavoro_in_azienda
FROM lt_sondaggio
LEFT JOIN (FROM ${tenure_dimension} WHERE ids_durata_lavoro_in_azienda > 0) USING (durata_lavoro_in_azienda)
