SELECT * FROM lt_denunce_delitti
ORDER BY osservazione DESC NULLS LAST,
         territorio, indicatore, tipo_di_delitto, sesso, eta, time_period, importato_il
LIMIT 200
