SELECT id_riga, provincia_domicilio, official AS provincia
FROM lt_sondaggio
LEFT JOIN (SELECT DISTINCT typed, official FROM ${typed_places}) ON typed = lower(trim(provincia_domicilio, ' '))
