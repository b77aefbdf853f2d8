WITH questions AS (
    SELECT DISTINCT dimension AS question FROM ${questionnaire_dimensions} WHERE dimension NOT LIKE 'tipo%'
),
answers AS (
    SELECT id_riga, question, lower(trim(written, ' ')) AS answer
    FROM lt_sondaggio
    UNPIVOT (written FOR question IN (COLUMNS(* EXCLUDE (id_riga, importato_il))))
    WHERE question IN (FROM questions) AND trim(written, ' ') <> ''
),
cells AS (
    SELECT x.question AS column_a, y.question AS column_b, x.answer AS a, y.answer AS b, count(*) AS observed
    FROM answers AS x
    JOIN answers AS y ON x.id_riga = y.id_riga AND x.question < y.question
    GROUP BY ALL
),
grid AS (
    SELECT column_a, column_b, a, b, n, coalesce(observed, 0) AS observed, n_a * n_b / n AS expected
    FROM (SELECT column_a, column_b, sum(observed) AS n FROM cells GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, a, sum(observed) AS n_a FROM cells GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, b, sum(observed) AS n_b FROM cells GROUP BY ALL)
    NATURAL LEFT JOIN cells
),
tests AS (
    SELECT column_a, column_b, n, least(count(DISTINCT a), count(DISTINCT b)) - 1 AS freedom,
           sum((observed - expected) ^ 2 / expected) AS statistic
    FROM grid
    GROUP BY ALL
)
SELECT x.question AS column_a, y.question AS column_b, coalesce(n, 0)::BIGINT AS n_responses,
       if(freedom > 0, statistic, NULL) AS chi_square, sqrt(chi_square / (n * freedom)) AS cramers_v
FROM questions AS x
JOIN questions AS y ON x.question < y.question
LEFT JOIN tests ON tests.column_a = x.question AND tests.column_b = y.question
