SELECT * RENAME (time_period AS anno, osservazione AS numero_chiamate) FROM lt_vittime
