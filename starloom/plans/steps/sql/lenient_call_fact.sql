SELECT coalesce(COLUMNS('^ids_'), -1), osservazione AS numero_chiamate FROM ${calls_on_victim_keys}
