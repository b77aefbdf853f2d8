WITH answers AS (
    SELECT id_riga, question, answer, string_split(answer, ',') AS pieces
    FROM lt_sondaggio
    UNPIVOT INCLUDE NULLS (answer FOR question IN (tipo_discriminazione, tipo_violenza))
)
SELECT id_riga, question, generate_subscripts(pieces, 1)::INT AS position, unnest(pieces) AS piece,
       len(pieces)::INT AS n_pieces
FROM answers WHERE answer <> ''
UNION ALL
SELECT id_riga, question, 0, NULL, length(answer)::INT FROM answers WHERE answer IS NULL OR answer = ''
