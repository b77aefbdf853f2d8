WITH cells AS (
    SELECT time_period, tipo_di_reato, sesso, eta_del_condannato_al_momento_del_reato AS eta,
           max(numero_condanne) AS convicted
    FROM lt_condanne
    WHERE COLUMNS(*) IS NOT NULL AND territorio = 'Italia' AND sesso IN ('Maschi', 'Femmine')
      AND upper(trim(eta, ' ')) <> 'TOTALE'
    GROUP BY ALL
)
SELECT time_period, tipo_di_reato, sesso, eta, count(*) AS n_cells, sum(convicted)::BIGINT AS numero_condanne
FROM cells
GROUP BY time_period, CUBE (tipo_di_reato, sesso, eta)
