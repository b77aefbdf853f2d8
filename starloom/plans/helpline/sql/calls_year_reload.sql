SELECT time_period, if(max(importato_il) >= TIMESTAMP '2025-12-01', 2, 1) AS load_no,
       count(*) AS n_rows, sum(osservazione)::BIGINT AS total
FROM lt_chiamate_vittime
GROUP BY time_period
