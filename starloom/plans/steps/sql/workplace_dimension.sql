SELECT row_number() OVER (ORDER BY provincia NULLS LAST) AS ids_provincia, provincia
FROM ${contributed_provinces}
WHERE place_column = 'provincia_ultimo_lavoro'
UNION ALL
VALUES (-1, 'Provincia sconosciuta')
