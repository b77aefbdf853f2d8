WITH cells AS (
    SELECT territorio, indicatore, tipo_di_delitto, sesso, eta, time_period,
           list(osservazione ORDER BY importato_il DESC, osservazione DESC NULLS LAST)
               FILTER (importato_il < TIMESTAMP '2025-01-01') AS earlier,
           list(osservazione ORDER BY importato_il DESC, osservazione DESC NULLS LAST) AS so_far
    FROM lt_denunce_delitti
    GROUP BY ALL
)
SELECT * EXCLUDE (earlier, so_far), if(earlier IS NULL, 'added', 'revised') AS change_kind,
       earlier[1] AS old_value, so_far[1] AS new_value, new_value - old_value AS delta
FROM cells
WHERE earlier IS NULL OR earlier[1] IS DISTINCT FROM so_far[1]
