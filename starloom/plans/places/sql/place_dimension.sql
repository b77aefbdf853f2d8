SELECT row_number() OVER (ORDER BY provincia NULLS LAST) AS ids_provincia, provincia
FROM ${contributed_provinces}
GROUP BY provincia
UNION ALL
VALUES (-1, 'Provincia sconosciuta')
