SELECT tavola, indicatore, voce, grado, territorio, sesso, count(DISTINCT time_period)::INT AS n_waves,
       min(time_period) AS first_year, max(time_period) AS last_year,
       first(osservazione ORDER BY time_period, osservazione DESC) AS first_share,
       first(osservazione ORDER BY time_period DESC, osservazione DESC) AS last_share,
       last_share - first_share AS delta
FROM lt_opinioni
WHERE COLUMNS(* EXCLUDE (frequenza, grado, stato_dell_osservazione)) IS NOT NULL
GROUP BY tavola, indicatore, voce, grado, territorio, sesso
HAVING n_waves > 1
