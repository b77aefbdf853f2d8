SELECT * EXCLUDE (osservazione), count(*) AS n_rows
FROM lt_vittime
WHERE COLUMNS(* EXCLUDE (osservazione)) IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
