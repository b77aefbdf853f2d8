SELECT ids_regione AS ids_territorio, regione, indicatore, tipo_di_delitto, upper(trim(sesso, ' ')) AS sesso,
       eta, time_period, osservazione AS numero_denunce, 'Landing' AS source_system
FROM ${routed_reports}
WHERE outcome = 'loaded'
