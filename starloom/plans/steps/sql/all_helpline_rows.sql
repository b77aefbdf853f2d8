SELECT 'lt_chiamate_vittime' AS table_name, * FROM lt_chiamate_vittime
UNION ALL BY NAME
SELECT 'lt_vittime' AS table_name, * FROM lt_vittime
