WITH written AS (
    SELECT id_riga, question, trim(place, ' ') AS typed
    FROM lt_sondaggio
    UNPIVOT (place FOR question IN (provincia_domicilio, provincia_ultimo_lavoro))
)
SELECT id_riga, question AS place_column, typed, member AS provincia
FROM ${matched_answers}
JOIN written USING (id_riga, question)
WHERE member IS NOT NULL
  AND lower(answer) NOT IN (SELECT lower(official) FROM ${typed_places} WHERE official IS NOT NULL)
