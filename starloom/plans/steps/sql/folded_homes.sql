SELECT id_riga, lower(provincia_domicilio) AS lower_case, upper(provincia_domicilio) AS upper_case
FROM ${trimmed_places}
