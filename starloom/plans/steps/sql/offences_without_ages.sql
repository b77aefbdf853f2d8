SELECT 'offence' AS relation, tipo_di_reato AS orphan, count(*) AS n_rows
FROM lt_condanne_reati_violenti ANTI JOIN lt_condanne USING (tipo_di_reato)
WHERE tipo_di_reato IS NOT NULL
GROUP BY tipo_di_reato
