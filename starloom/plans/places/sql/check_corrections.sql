WITH corrections AS (SELECT lower(trim(originale, ' ')) AS folded, * FROM man_mapping_province),
findings AS (
    SELECT folded, count(*) AS n_corrections,
           count(*) > 1 AS "repeated",
           count(DISTINCT corretto) > 1 AS "conflict",
           bool_and(corretto IS NULL) AS undecided,
           bool_or(corretto IS NOT NULL AND corretto NOT IN (SELECT provincia FROM province_italiane))
               AS unofficial_target,
           bool_or(originale <> folded) AS not_normalized,
           (folded IN (SELECT typed FROM ${typed_places})) IS NOT TRUE AS unused
    FROM corrections
    GROUP BY folded
)
SELECT folded AS originale, problem, n_corrections
FROM findings
UNPIVOT (found FOR problem IN ("repeated", "conflict", undecided, unofficial_target, not_normalized, unused))
WHERE found
