WITH members AS ${reset_opinion_layer}
SELECT tavola, frequency.member_key AS ids_frequenza, frequenza,
       territory.member_key AS ids_territorio, territorio, indicatore, sex.member_key AS ids_sesso, sesso,
       voce, grado, wave.member_key AS ids_time, time_period, osservazione, stato_dell_osservazione
FROM lt_opinioni
JOIN members AS frequency ON frequency.dimension = 'frequenza' AND frequency.label = frequenza
JOIN members AS territory ON territory.dimension = 'territorio' AND territory.label = territorio
JOIN members AS sex ON sex.dimension = 'sesso' AND sex.label = sesso
JOIN members AS wave ON wave.dimension = 'time_period' AND wave.label = time_period::VARCHAR
