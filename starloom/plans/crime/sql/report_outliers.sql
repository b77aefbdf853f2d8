WITH centred AS (
    SELECT * EXCLUDE (importato_il), median(osservazione::DOUBLE) OVER series AS series_median
    FROM ${crime_reports_upsert}
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW series AS (PARTITION BY territorio, indicatore, tipo_di_delitto, sesso, eta)
    QUALIFY count(*) OVER series >= 5
)
SELECT *, median(abs(osservazione - series_median)) OVER series AS series_mad
FROM centred
WINDOW series AS (PARTITION BY territorio, indicatore, tipo_di_delitto, sesso, eta)
QUALIFY abs(osservazione - series_median) > greatest(10, 6 * series_mad)
