SELECT id_riga, trim(unnest(if(tipo_violenza <> '', string_split(tipo_violenza, ','), [NULL])), ' ') AS item
FROM lt_sondaggio
