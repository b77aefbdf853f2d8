-- Every home and workplace answer, trimmed and lower-cased, with the official name it stands for, if any.
WITH places AS (
    SELECT place_column, lower(trim(answer, ' ')) AS typed, importato_il
    FROM lt_sondaggio
    UNPIVOT INCLUDE NULLS (answer FOR place_column IN (provincia_domicilio, provincia_ultimo_lavoro))
)
SELECT places.*, coalesce(by_name, by_code) AS official
FROM places
LEFT JOIN (
    SELECT lower(provincia) AS typed, min(provincia) AS by_name FROM province_italiane GROUP BY ALL
) USING (typed)
LEFT JOIN (
    SELECT lower(sigla) AS typed, min(provincia) AS by_code FROM province_italiane GROUP BY ALL
) USING (typed)
