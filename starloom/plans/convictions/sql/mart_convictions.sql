SELECT if(territorio = 'Italia', 1, 2) AS ids_nazione, ids_reato, ids_sesso, ids_anno, numero_condanne
FROM ${conviction_facts}
WHERE territorio IN ('Italia', 'Estero')
