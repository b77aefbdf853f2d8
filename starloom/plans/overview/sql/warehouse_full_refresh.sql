WITH marts (mart, source_rows, fact_rows, fact_total) AS (
    SELECT 'mart_questionnaire', (SELECT count(*) FROM lt_sondaggio), count(*), NULL
    FROM ${questionnaire_staging}
    UNION ALL
    SELECT 'mart_opinions', (SELECT count(*) FROM lt_opinioni), count(*), NULL
    FROM ${mart_opinions}
    UNION ALL
    SELECT 'mart_victims', (SELECT count(*) FROM lt_vittime), count(*), sum(numero_chiamate)
    FROM ${mart_victims}
    UNION ALL
    SELECT 'mart_calls', (SELECT count(*) FROM lt_chiamate_vittime), count(*), sum(numero_chiamate)
    FROM ${mart_calls}
    UNION ALL
    SELECT 'mart_crime_reports', (SELECT count(*) FROM lt_denunce_delitti), count(*), sum(numero_denunce)
    FROM ${mart_crime_reports}
    UNION ALL
    SELECT 'mart_convictions', (SELECT count(*) FROM lt_condanne_reati_violenti), count(*), sum(numero_condanne)
    FROM ${mart_convictions}
)
SELECT mart, source_rows, fact_rows, fact_total::BIGINT AS fact_total, fact_rows > 0 AS has_rows FROM marts
