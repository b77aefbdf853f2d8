WITH years AS (
    SELECT row_number() OVER (ORDER BY year NULLS LAST) AS ids_anno, year
    FROM (SELECT time_period AS year FROM lt_vittime UNION SELECT anno FROM ${conviction_year_dimension})
), sexes AS (
    SELECT row_number() OVER (ORDER BY sex NULLS LAST) AS ids_sesso, sex
    FROM (
        SELECT upper(trim(sesso, ' ')) AS sex FROM lt_vittime
        UNION SELECT upper(trim(sesso, ' ')) FROM lt_condanne_reati_violenti WHERE sesso <> 'Totale'
    )
), facts(mart, time_period, sesso, figure) AS (
    SELECT 'mart_victims', time_period, sesso, numero_chiamate FROM ${mart_victims}
    UNION ALL SELECT 'mart_calls', time_period, sesso, numero_chiamate FROM ${mart_calls}
    UNION ALL SELECT 'mart_crime_reports', time_period, sesso, numero_denunce FROM ${mart_crime_reports}
    UNION ALL SELECT 'mart_convictions', time_period, sesso, osservazione FROM lt_condanne_reati_violenti
    WHERE territorio IN ('Italia', 'Estero') AND sesso <> 'Totale' AND tipo_di_reato IS NOT NULL
)
SELECT mart, ids_anno, time_period, ids_sesso, sex AS sesso, count(*) AS fact_rows, sum(figure)::BIGINT AS fact_total
FROM facts
JOIN years ON year = time_period
JOIN sexes ON sex = upper(trim(facts.sesso, ' '))
GROUP BY mart, ids_anno, time_period, ids_sesso, sex
