WITH imports AS (
    SELECT * EXCLUDE (osservazione), max(osservazione) AS osservazione FROM lt_denunce_delitti GROUP BY ALL
),
versions AS (
    SELECT * FROM imports
    WINDOW cell AS (
        PARTITION BY territorio, indicatore, tipo_di_delitto, sesso, eta, time_period ORDER BY importato_il
    )
    QUALIFY row_number() OVER cell = 1 OR osservazione IS DISTINCT FROM lag(osservazione) OVER cell
)
SELECT territorio, indicatore, tipo_di_delitto, sesso, eta, time_period,
       (row_number() OVER cell)::INT AS version_no, osservazione,
       importato_il AS valid_from, lead(importato_il) OVER cell AS valid_to
FROM versions
WINDOW cell AS (
    PARTITION BY territorio, indicatore, tipo_di_delitto, sesso, eta, time_period ORDER BY importato_il
)
