SELECT reports.*, ids_provincia
FROM lt_denunce_delitti AS reports
JOIN (
    SELECT upper(trim(territorio, ' ')) AS spelling, min(ids_provincia) AS ids_provincia
    FROM mapping_territori
    GROUP BY ALL
) ON spelling = upper(trim(territorio, ' '))
