WITH items AS (
    SELECT DISTINCT id_riga, question, lower(trim(unnest(string_split(answer, ',')), ' ')) AS item
    FROM lt_sondaggio
    UNPIVOT (answer FOR question IN (tipo_discriminazione, tipo_violenza))
),
pairs AS (
    SELECT id_riga, d.item AS discrimination_item, v.item AS violence_item
    FROM items AS d
    JOIN items AS v USING (id_riga)
    WHERE d.question = 'tipo_discriminazione' AND v.question = 'tipo_violenza' AND '' NOT IN (d.item, v.item)
)
SELECT DISTINCT discrimination_item, violence_item,
       count(*) OVER (PARTITION BY discrimination_item, violence_item) AS n_both,
       count(DISTINCT id_riga) OVER (PARTITION BY discrimination_item) AS n_discrimination,
       count(DISTINCT id_riga) OVER (PARTITION BY violence_item) AS n_violence,
       n_both * count(DISTINCT id_riga) OVER () / (n_discrimination * n_violence) AS lift
FROM pairs
