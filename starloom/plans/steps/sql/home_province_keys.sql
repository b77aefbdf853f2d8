SELECT id_riga, provincia_domicilio, ids_provincia_domicilio FROM ${both_province_keys}
