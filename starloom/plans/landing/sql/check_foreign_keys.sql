WITH unmatched (relation, orphan) AS (
    SELECT 'calls_reason', motivi_della_chiamata
    FROM lt_chiamate_vittime ANTI JOIN lt_vittime USING (motivi_della_chiamata)
    UNION ALL
    SELECT 'calls_year', time_period::VARCHAR FROM lt_chiamate_vittime ANTI JOIN lt_vittime USING (time_period)
    UNION ALL
    SELECT 'reports_sex', sesso FROM lt_denunce_delitti ANTI JOIN lt_vittime USING (sesso)
    UNION ALL
    SELECT 'reports_year', time_period::VARCHAR FROM lt_denunce_delitti ANTI JOIN lt_vittime USING (time_period)
    UNION ALL
    SELECT 'province_region', regione
    FROM mapping_territori ANTI JOIN lt_chiamate_vittime AS calls ON calls.territorio = regione
    UNION ALL
    SELECT 'correction_target', corretto
    FROM man_mapping_province ANTI JOIN province_italiane ON provincia = corretto
)
SELECT relation, orphan, count(*) AS n_rows FROM unmatched WHERE orphan IS NOT NULL GROUP BY ALL
