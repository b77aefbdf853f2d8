WITH spellings AS (
    SELECT column_name, spelling, count(*) AS n_rows
    FROM lt_denunce_delitti
    UNPIVOT (spelling FOR column_name IN (territorio, indicatore, tipo_di_delitto, sesso, eta))
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (same_label ORDER BY n_rows DESC, spelling) AS preferred
FROM spellings
WINDOW same_label AS (PARTITION BY column_name, upper(trim(spelling, ' ')))
QUALIFY count(*) OVER same_label > 1
