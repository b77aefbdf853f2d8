SELECT DISTINCT tipo_di_reato, time_period FROM lt_condanne_reati_violenti
