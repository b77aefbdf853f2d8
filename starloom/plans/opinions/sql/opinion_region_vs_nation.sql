WITH shares AS (
    SELECT tavola, indicatore, voce, [grado] AS degree, time_period, territorio, max(osservazione) AS share
    FROM lt_opinioni
    WHERE COLUMNS(['indicatore', 'voce', 'time_period', 'osservazione']) IS NOT NULL AND sesso = 'Totale'
    GROUP BY ALL
),
nation AS (SELECT * EXCLUDE (territorio, share), share AS national_share FROM shares WHERE territorio = 'Italia')
SELECT tavola, indicatore, voce, degree[1] AS grado, time_period, territorio AS regione,
       share, national_share, share - national_share AS difference,
       (rank() OVER (PARTITION BY tavola, indicatore, voce, degree, time_period ORDER BY share DESC))::INT
           AS rank_no
FROM shares
LEFT JOIN nation USING (tavola, indicatore, voce, degree, time_period)
WHERE territorio IN (SELECT regione FROM mapping_territori)
