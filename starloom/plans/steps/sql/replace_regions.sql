SELECT row_number() OVER (ORDER BY regione) AS ids_regione, regione
FROM (SELECT regione FROM mapping_territori INTERSECT SELECT territorio FROM lt_chiamate_vittime)
