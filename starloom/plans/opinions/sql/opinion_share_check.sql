WITH degrees AS (
    SELECT * EXCLUDE (osservazione, stato_dell_osservazione), max(osservazione) AS share
    FROM lt_opinioni
    WHERE grado IS NOT NULL AND osservazione IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (grado, share), count(*)::INT AS n_grades, sum(share)::DECIMAL(15, 1) AS share_sum
FROM degrees
GROUP BY ALL
HAVING share_sum NOT BETWEEN 99.5 AND 100.5
