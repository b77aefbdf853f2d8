WITH cells AS (
    SELECT territorio, motivi_della_chiamata, time_period,
           max(osservazione) FILTER (sesso = 'Maschi') AS men,
           max(osservazione) FILTER (sesso = 'Femmine') AS women,
           max(osservazione) FILTER (sesso = 'Totale') AS total
    FROM lt_vittime
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT territorio, motivi_della_chiamata, time_period,
       CASE WHEN men IS NULL THEN 'Maschi' WHEN women IS NULL THEN 'Femmine' ELSE 'Totale' END AS sesso,
       CASE WHEN men IS NULL THEN total - women WHEN women IS NULL THEN total - men ELSE men + women END
           AS recovered,
       recovered >= 0 AS plausible
FROM cells
WHERE list_count([men, women, total]) = 2
