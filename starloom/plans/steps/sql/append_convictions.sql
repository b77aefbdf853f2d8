SELECT * FROM lt_condanne
UNION ALL BY NAME
SELECT * RENAME (osservazione AS numero_condanne) FROM lt_condanne_reati_violenti
