WITH form (column_name) AS (
    SELECT column_name FROM (DESCRIBE lt_sondaggio) WHERE column_name NOT IN ('id_riga', 'importato_il')
),
answers AS (
    SELECT id_riga, column_name, answer, count(answer) OVER (PARTITION BY column_name, answer) AS n
    FROM lt_sondaggio
    UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS(* EXCLUDE (id_riga, importato_il))))
)
SELECT column_name, count(id_riga) - count(answer) AS n_null,
       count(*) FILTER (trim(answer, ' ') = '') AS n_blank,
       count(*) FILTER (trim(answer, ' ') NOT IN ('', answer)) AS n_padded,
       count(DISTINCT answer) AS n_distinct, max(length(answer))::INT AS max_length,
       first(answer ORDER BY n DESC, answer) AS top_value, nullif(max(n), 0) AS top_rows
FROM form
LEFT JOIN answers USING (column_name)
GROUP BY column_name
