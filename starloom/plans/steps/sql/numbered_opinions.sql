SELECT row_number() OVER (
           PARTITION BY tavola
           ORDER BY frequenza, territorio, indicatore, sesso, voce, grado, time_period, osservazione,
                    stato_dell_osservazione
       ) AS ids,
       *
FROM lt_opinioni
