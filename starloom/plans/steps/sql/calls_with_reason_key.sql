SELECT * EXCLUDE (ids_territorio, ids_sesso, ids_anno)
FROM ${calls_on_victim_keys}
WHERE ids_motivi_chiamata IS NOT NULL
