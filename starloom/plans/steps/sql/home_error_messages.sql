SELECT id_riga, concat('Valore provincia "', provincia_domicilio, '" non valido') AS messaggio
FROM ${official_homes}
WHERE provincia IS NULL
