SELECT territorio AS regione, time_period,
       (row_number() OVER (place ORDER BY numero_chiamate DESC, motivi_della_chiamata))::INT AS rank_no,
       motivi_della_chiamata, numero_chiamate,
       numero_chiamate / nullif(sum(numero_chiamate) OVER place, 0) AS share
FROM ${current_calls}
WHERE sesso = 'Femmine' AND territorio IN (SELECT regione FROM mapping_territori)
  AND numero_chiamate IS NOT NULL
WINDOW place AS (PARTITION BY territorio, time_period)
QUALIFY rank_no <= 3
