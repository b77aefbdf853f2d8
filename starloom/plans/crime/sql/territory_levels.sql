-- The first level that knows each trimmed, upper-cased name, and its region there.
SELECT upper(trim(name, ' ')) AS spelling, geo_level, regione
FROM (
    SELECT 1 AS choice, 'provincia' AS geo_level, territorio AS name, regione FROM mapping_territori
    UNION ALL
    SELECT 2, 'regione', regione, regione FROM mapping_territori
    UNION ALL
    SELECT 3, 'area', nome_area, NULL FROM mapping_territori
    UNION ALL
    SELECT 4, 'nazione', unnest(['Italia', 'Estero']), NULL
)
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY choice, regione) = 1
