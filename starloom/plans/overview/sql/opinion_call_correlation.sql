WITH rates AS (
    SELECT territorio AS regione, time_period, 100000 * calls / residents AS rate
    FROM (
        SELECT territorio, time_period, sum(numero_chiamate) AS calls
        FROM ${current_calls} WHERE sesso = 'Totale' GROUP BY ALL
    )
    JOIN (
        SELECT territorio, time_period, max(osservazione) AS residents
        FROM lt_popolazione WHERE sesso = 'Totale' AND eta = 'Totale' GROUP BY ALL
    ) USING (territorio, time_period)
    WHERE calls IS NOT NULL AND residents > 0
)
SELECT tavola, indicatore, voce, grado, time_period, count(*)::INT AS n_regions,
       CASE WHEN count(DISTINCT share) > 1 AND count(DISTINCT rate) > 1
            THEN if(abs(corr(share, rate)) < 0.000001, 0, corr(share, rate)) END AS correlation
FROM ${opinion_region_vs_nation}
JOIN rates USING (regione, time_period)
GROUP BY ALL
HAVING count(*) >= 3
