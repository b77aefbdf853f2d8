SELECT row_number() OVER (ORDER BY tipo_di_delitto NULLS LAST) AS ids_tipo_delitto, tipo_di_delitto
FROM lt_denunce_delitti
GROUP BY tipo_di_delitto
