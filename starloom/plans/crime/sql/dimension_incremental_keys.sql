SELECT row_number() OVER (ORDER BY min(importato_il), tipo_di_delitto) AS ids_tipo_delitto, tipo_di_delitto,
       min(importato_il) AS first_seen, max(importato_il) AS last_seen
FROM lt_denunce_delitti
WHERE tipo_di_delitto IS NOT NULL
GROUP BY tipo_di_delitto
