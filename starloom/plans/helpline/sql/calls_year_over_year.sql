WITH cells AS ${current_calls}
SELECT cells.*, earlier.numero_chiamate AS previous, cells.numero_chiamate - previous AS delta,
       delta / nullif(previous, 0) AS growth
FROM cells
LEFT JOIN (
    SELECT * REPLACE (time_period::BIGINT + 1 AS time_period) FROM cells
) AS earlier USING (territorio, sesso, motivi_della_chiamata, time_period)
