SELECT typed AS provincia, concat('Valore provincia "', typed, '" non valido') AS messaggio
FROM (SELECT DISTINCT typed FROM ${typed_places} WHERE official IS NULL)
LEFT JOIN man_mapping_province ON originale = typed
WHERE corretto IS NULL
