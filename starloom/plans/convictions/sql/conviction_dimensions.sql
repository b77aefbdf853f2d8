WITH members (dimension, label, source_system) AS (
    SELECT 'tipo_reato', tipo_di_reato, 'Landing' FROM lt_condanne_reati_violenti
    UNION
    SELECT 'area', nome_area, 'Landing' FROM ${area_dimension}
    UNION
    SELECT 'sesso', sesso, 'ETL' FROM lt_condanne_reati_violenti WHERE sesso <> 'Totale'
    UNION
    SELECT 'eta_condannato', eta_del_condannato_al_momento_del_reato AS eta, 'ETL'
    FROM lt_condanne
    WHERE eta <> 'Totale'
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY label NULLS LAST) AS member_key,
       label, source_system
FROM members
UNION ALL
SELECT 'anno', ids_anno, anno::VARCHAR, 'Landing' FROM ${conviction_year_dimension}
