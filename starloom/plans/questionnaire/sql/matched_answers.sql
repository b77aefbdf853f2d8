-- Each staged response's twelve answers with the member each one finds, or null.
WITH answers AS (
    SELECT id_riga, question, answer
    FROM ${questionnaire_staging}
    UNPIVOT INCLUDE NULLS (answer FOR question IN (COLUMNS(* EXCLUDE (id_riga, inviato_il, n_copies))))
)
SELECT answers.*, if(question LIKE 'provincia%', places.provincia, members.label) AS member
FROM answers
LEFT JOIN ${questionnaire_dimensions} AS members
    ON members.dimension = question AND members.label = answer AND NOT is_placeholder
LEFT JOIN ${place_spellings} AS places ON spelling = lower(answer)
