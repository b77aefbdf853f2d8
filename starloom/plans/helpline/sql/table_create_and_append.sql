SELECT *, 'landing' AS source_system FROM lt_chiamate_vittime
UNION ALL BY NAME
SELECT * FROM lt_vittime
