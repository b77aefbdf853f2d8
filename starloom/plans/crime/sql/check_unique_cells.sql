SELECT territorio, indicatore, tipo_di_delitto, sesso, eta, time_period,
       count(*) AS n_rows, count(DISTINCT [osservazione]) AS n_values
FROM lt_denunce_delitti
WHERE COLUMNS(* EXCLUDE (osservazione)) IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
