SELECT min(id_riga) AS id_riga, * EXCLUDE (id_riga, importato_il), count(*) AS n_copies
FROM ${staged_places}
GROUP BY ALL
