SELECT tipo_di_reato, time_period, sum(osservazione)::BIGINT AS total
FROM lt_condanne_reati_violenti
GROUP BY ALL
ORDER BY total DESC NULLS FIRST
