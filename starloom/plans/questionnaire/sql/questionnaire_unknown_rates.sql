WITH questions (question) AS (
    SELECT dimension FROM ${questionnaire_dimensions}
    UNION
    VALUES ('provincia_domicilio'), ('provincia_ultimo_lavoro')
)
SELECT question AS column_name, count(id_riga) AS fact_rows, count(id_riga) - count(member) AS n_unknown,
       count(*) FILTER (member IS NULL AND trim(answer, ' ') <> '') AS n_unknown_answered,
       n_unknown / nullif(fact_rows, 0) AS unknown_share
FROM questions
LEFT JOIN ${matched_answers} USING (question)
GROUP BY question
