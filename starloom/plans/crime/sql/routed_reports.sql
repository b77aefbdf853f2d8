-- Every crime report with its region and its outcome: loaded, or the first reason to drop it.
WITH regions AS ${replace_regions},
spellings AS (
    SELECT upper(trim(name, ' ')) AS spelling, ids_regione, regione
    FROM (
        SELECT 1 AS choice, territorio AS name, ids_regione, regione
        FROM mapping_territori
        JOIN regions USING (regione)
        UNION ALL
        SELECT 2, regione, ids_regione, regione FROM regions
    )
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY choice, ids_regione) = 1
)
SELECT reports.*, ids_regione, regione,
       CASE
           WHEN regione IS NULL THEN 'no_region'
           WHEN coalesce(upper(trim(sesso, ' ')), '') IN ('', 'TOTALE', 'ENTRAMBI', 'TOT', 'TUTTI')
               THEN 'sex_total'
           WHEN upper(trim(sesso, ' ')) NOT IN (
               SELECT upper(trim(sesso, ' ')) FROM lt_vittime WHERE sesso IS NOT NULL
           ) THEN 'unknown_sex'
           WHEN (time_period IN (SELECT time_period FROM lt_vittime)) IS NOT TRUE THEN 'unknown_year'
           WHEN indicatore IS NULL OR tipo_di_delitto IS NULL OR eta IS NULL THEN 'null_label'
           ELSE 'loaded'
       END AS outcome
FROM lt_denunce_delitti AS reports
LEFT JOIN spellings ON spelling = upper(trim(territorio, ' '))
