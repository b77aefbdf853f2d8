WITH responses AS (
    SELECT id_riga, tipo_discriminazione, tipo_violenza, nullif(lower(trim(genere, ' ')), '') AS gender,
           count(*) OVER (PARTITION BY gender) AS n_gender
    FROM lt_sondaggio
),
items AS (
    SELECT id_riga, gender, n_gender, question, lower(trim(unnest(string_split(answer, ',')), ' ')) AS item
    FROM responses
    UNPIVOT (answer FOR question IN (tipo_discriminazione, tipo_violenza))
)
SELECT question, item, gender AS genere, count(DISTINCT id_riga) AS n_responses, n_gender,
       n_responses / n_gender AS share
FROM items
WHERE item <> ''
GROUP BY question, item, gender, n_gender
