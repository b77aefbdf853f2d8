SELECT row_number() OVER (ORDER BY motivi_della_chiamata NULLS LAST) AS ids_motivi_chiamata,
       motivi_della_chiamata
FROM lt_vittime
GROUP BY motivi_della_chiamata
