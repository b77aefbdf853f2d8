SELECT id_riga, provincia_domicilio, provincia IS NULL AS err FROM ${official_homes}
