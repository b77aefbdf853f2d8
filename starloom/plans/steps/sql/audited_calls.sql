SELECT *, 'landing' AS source_system FROM lt_chiamate_vittime
