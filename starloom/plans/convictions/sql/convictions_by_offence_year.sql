SELECT tipo_di_reato, time_period, sum(numero_condanne)::BIGINT AS totale_condanne,
       rank() OVER (ORDER BY sum(numero_condanne) DESC NULLS FIRST) AS rank_no
FROM lt_condanne
GROUP BY tipo_di_reato, time_period
ORDER BY rank_no
