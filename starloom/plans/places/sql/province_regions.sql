-- The region of each official province, found through its code.
SELECT provincia, min(regione) AS regione
FROM province_italiane
JOIN mapping_territori ON sigla_territorio = sigla
GROUP BY provincia
