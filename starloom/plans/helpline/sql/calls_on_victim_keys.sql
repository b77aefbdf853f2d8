-- Every call row with the keys that its labels have among the victims' calls, or null.
SELECT calls.*, ids_territorio, ids_sesso, ids_motivi_chiamata, ids_anno
FROM lt_chiamate_vittime AS calls
LEFT JOIN (
    SELECT DISTINCT territorio, dense_rank() OVER (ORDER BY territorio NULLS LAST) AS ids_territorio
    FROM lt_vittime
) USING (territorio)
LEFT JOIN (
    SELECT DISTINCT sesso, dense_rank() OVER (ORDER BY sesso NULLS LAST) AS ids_sesso FROM lt_vittime
) USING (sesso)
LEFT JOIN ${create_call_reasons} USING (motivi_della_chiamata)
LEFT JOIN (
    SELECT DISTINCT time_period, dense_rank() OVER (ORDER BY time_period NULLS LAST) AS ids_anno
    FROM lt_vittime
) USING (time_period)
