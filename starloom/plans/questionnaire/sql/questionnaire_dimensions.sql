WITH dimensions (dimension, placeholder) AS (
    VALUES
        ('genere', 'Valore fittizio'),
        ('fascia_eta', 'Valore fittizio'),
        ('grandezza_azienda', 'Valore fittizio'),
        ('durata_lavoro_in_azienda', 'Durata fittizia'),
        ('vittima_o_testimone_discriminazione_in_azienda', 'Valore fittizio'),
        ('tipo_discriminazione', 'Discriminazione fittizia'),
        ('vittima_o_testimone_violenza_in_azienda', 'Valore fittizio'),
        ('tipo_violenza', 'Violenza fittizia'),
        ('presenza_formazione_antidiscriminazione_in_azienda', 'Valore fittizio'),
        ('presenza_regolamenti_antidiscriminazione', 'Valore fittizio')
),
members (dimension, label) AS (
    SELECT question, item FROM ${answer_items}
    UNION
    SELECT question, if(trim(answer, ' ') <> '', trim(answer, ' '), 'Non indicato')
    FROM lt_sondaggio
    UNPIVOT INCLUDE NULLS (
        answer FOR question IN (durata_lavoro_in_azienda, presenza_regolamenti_antidiscriminazione)
    )
    UNION
    SELECT question, answer
    FROM lt_sondaggio
    UNPIVOT INCLUDE NULLS (
        answer FOR question IN (
            genere, fascia_eta, grandezza_azienda, vittima_o_testimone_discriminazione_in_azienda,
            vittima_o_testimone_violenza_in_azienda, presenza_formazione_antidiscriminazione_in_azienda
        )
    )
)
SELECT dimension, false AS is_placeholder, label,
       row_number() OVER (PARTITION BY dimension ORDER BY label NULLS LAST) AS member_key
FROM members
UNION ALL
SELECT dimension, true, placeholder, -1 FROM dimensions
