-- The figure of the latest import of every fully labelled cell.
SELECT territorio, sesso, motivi_della_chiamata, time_period, osservazione AS numero_chiamate
FROM lt_chiamate_vittime
WHERE COLUMNS(* EXCLUDE (osservazione)) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY territorio, sesso, motivi_della_chiamata, time_period
    ORDER BY importato_il DESC, osservazione DESC NULLS LAST
) = 1
