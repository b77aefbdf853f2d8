SELECT * FROM lt_denunce_delitti WHERE COLUMNS(* EXCLUDE (osservazione)) IS NOT NULL AND osservazione IS NULL
