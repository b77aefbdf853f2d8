SELECT tipo_di_reato, time_period AS anno, sum(osservazione)::BIGINT AS totale_condanne,
       rank() OVER (ORDER BY sum(osservazione) DESC NULLS FIRST) AS rank_no
FROM lt_condanne_reati_violenti
WHERE territorio IN ('Italia', 'Estero') AND sesso <> 'Totale'
  AND tipo_di_reato IS NOT NULL AND time_period IS NOT NULL
GROUP BY tipo_di_reato, time_period
ORDER BY rank_no
