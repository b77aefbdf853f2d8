SELECT ids_provincia, sigla_territorio, territorio, regione, ids_regione
FROM mapping_territori
LEFT JOIN ${replace_regions} USING (regione)
