-- Each response's distinct items under both multi-select questions.
WITH pieces AS (
    SELECT id_riga, question,
           unnest(
               CASE
                   WHEN answer <> '' THEN string_split(answer, ',')
                   WHEN question = 'tipo_violenza' THEN ['Nessuna violenza indicata']
                   ELSE ['Nessuna discriminazione indicata']
               END
           ) AS piece
    FROM lt_sondaggio
    UNPIVOT INCLUDE NULLS (answer FOR question IN (tipo_discriminazione, tipo_violenza))
)
SELECT DISTINCT id_riga, question, trim(piece, ' ') AS item FROM pieces
