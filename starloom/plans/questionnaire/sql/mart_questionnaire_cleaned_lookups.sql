WITH single_items AS (
    SELECT id_riga, question, min(item) AS item
    FROM ${answer_items}
    WHERE item <> ''
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT id_riga,
       if(trim(tenure, ' ') <> '', trim(tenure, ' '), 'Non indicato') AS durata_lavoro_in_azienda,
       if(trim(rules, ' ') <> '', trim(rules, ' '), 'Non indicato') AS presenza_regolamenti_antidiscriminazione,
       discrimination.item AS tipo_discriminazione, violence.item AS tipo_violenza
FROM (
    SELECT id_riga, durata_lavoro_in_azienda AS tenure, presenza_regolamenti_antidiscriminazione AS rules
    FROM ${questionnaire_staging}
)
LEFT JOIN (FROM single_items WHERE question = 'tipo_discriminazione') AS discrimination USING (id_riga)
LEFT JOIN (FROM single_items WHERE question = 'tipo_violenza') AS violence USING (id_riga)
