WITH victims AS (
    SELECT * REPLACE (time_period::VARCHAR AS time_period),
           (territorio || sesso || motivi_della_chiamata || time_period) IS NOT NULL AS enters
    FROM lt_vittime
)
SELECT dimension, label, count(*) FILTER (enters) AS fact_rows,
       (sum(osservazione) FILTER (enters))::BIGINT AS numero_chiamate
FROM victims
UNPIVOT (label FOR dimension IN (territorio, sesso, motivi_della_chiamata, time_period))
GROUP BY dimension, label
