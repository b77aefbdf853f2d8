-- The territory and year of every row of the six statistical tables.
SELECT 'lt_opinioni' AS table_name, territorio, time_period FROM lt_opinioni
UNION ALL
SELECT 'lt_vittime', territorio, time_period FROM lt_vittime
UNION ALL
SELECT 'lt_chiamate_vittime', territorio, time_period FROM lt_chiamate_vittime
UNION ALL
SELECT 'lt_denunce_delitti', territorio, time_period FROM lt_denunce_delitti
UNION ALL
SELECT 'lt_condanne_reati_violenti', territorio, time_period FROM lt_condanne_reati_violenti
UNION ALL
SELECT 'lt_condanne', territorio, time_period FROM lt_condanne
