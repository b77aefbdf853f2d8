SELECT id_riga, if(tenure <> '', tenure, 'Non indicato') AS durata_lavoro_in_azienda,
       if(rules <> '', rules, 'Non indicato') AS presenza_regolamenti_antidiscriminazione
FROM (
    SELECT id_riga, trim(durata_lavoro_in_azienda, ' ') AS tenure,
           trim(presenza_regolamenti_antidiscriminazione, ' ') AS rules
    FROM lt_sondaggio
)
