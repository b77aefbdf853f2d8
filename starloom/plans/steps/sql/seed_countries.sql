SELECT ids_nazione, nazione, count(territorio) AS n_rows
FROM (VALUES (1, 'Italia'), (2, 'Estero')) AS countries(ids_nazione, nazione)
LEFT JOIN lt_condanne_reati_violenti ON territorio = nazione
GROUP BY ALL
