-- The province member behind each lower-cased place: its own, or else that of its correction.
WITH members AS (SELECT * FROM ${place_dimension} WHERE ids_provincia > 0)
SELECT spelling, ids_provincia, provincia
FROM (
    SELECT 1 AS choice, lower(provincia) AS spelling, * FROM members
    UNION ALL
    SELECT 2, lower(originale), members.*
    FROM man_mapping_province
    JOIN members ON lower(provincia) = lower(corretto)
)
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY choice, provincia) = 1
