SELECT ids_provincia, provincia, regione, ids_regione
FROM ${place_dimension}
LEFT JOIN ${province_regions} USING (provincia)
LEFT JOIN ${replace_regions} USING (regione)
