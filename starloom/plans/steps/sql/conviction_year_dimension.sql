SELECT row_number() OVER (ORDER BY time_period NULLS LAST) AS ids_anno, time_period AS anno
FROM ${statistical_rows}
WHERE table_name IN ('lt_condanne_reati_violenti', 'lt_chiamate_vittime')
GROUP BY time_period
