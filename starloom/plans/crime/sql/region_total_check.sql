WITH cells AS (SELECT * FROM ${crime_reports_upsert} WHERE COLUMNS(*) IS NOT NULL),
sums AS (
    SELECT regione, indicatore, tipo_di_delitto, sesso, eta, time_period,
           count(*)::INT AS n_provinces, sum(osservazione)::BIGINT AS province_sum
    FROM cells
    JOIN mapping_territori USING (territorio)
    GROUP BY ALL
)
SELECT regione, indicatore, tipo_di_delitto, sesso, eta, time_period, n_provinces,
       osservazione AS region_value, province_sum, osservazione - province_sum AS difference
FROM sums
JOIN (SELECT regione, count(*) AS n_provinces FROM mapping_territori GROUP BY ALL) USING (regione, n_provinces)
JOIN (SELECT territorio AS regione, * FROM cells)
    USING (regione, indicatore, tipo_di_delitto, sesso, eta, time_period)
WHERE osservazione <> province_sum
