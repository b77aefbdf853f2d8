SELECT territorio, tipo_di_reato, eta_del_condannato_al_momento_del_reato AS eta, time_period,
       max(numero_condanne) FILTER (sesso = 'Maschi') AS maschi,
       max(numero_condanne) FILTER (sesso = 'Femmine') AS femmine,
       max(numero_condanne) FILTER (sesso = 'Totale') AS totale,
       totale - maschi - femmine AS difference
FROM lt_condanne
WHERE COLUMNS(*) IS NOT NULL
GROUP BY territorio, tipo_di_reato, eta, time_period
HAVING difference <> 0
