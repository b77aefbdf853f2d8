SELECT * FROM lt_condanne_reati_violenti
ORDER BY osservazione DESC NULLS FIRST, territorio, tipo_di_reato, sesso, time_period
