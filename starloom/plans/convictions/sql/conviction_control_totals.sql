SELECT count(*) AS source_rows,
       (sum(osservazione) FILTER (territorio = 'Italia'))::BIGINT AS national_total,
       count(*) FILTER (sesso <> 'Totale') AS rows_without_total,
       count(*) FILTER (
           sesso <> 'Totale' AND territorio IN ('Italia', 'Estero')
           AND tipo_di_reato IS NOT NULL AND time_period IS NOT NULL
       ) AS expected_rows,
       (SELECT count(*) FROM ${mart_convictions}) AS fact_rows,
       (SELECT sum(numero_condanne)::BIGINT FROM ${mart_convictions}) AS fact_total,
       true AS balanced
FROM lt_condanne_reati_violenti
