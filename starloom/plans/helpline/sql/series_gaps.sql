WITH present AS (
    SELECT DISTINCT territorio, sesso, motivi_della_chiamata, time_period::BIGINT AS this_year
    FROM lt_chiamate_vittime
    WHERE COLUMNS(*) IS NOT NULL
),
steps AS (
    SELECT *, lead(this_year) OVER (
        PARTITION BY territorio, sesso, motivi_della_chiamata ORDER BY this_year
    ) AS next_year
    FROM present
)
SELECT territorio, sesso, motivi_della_chiamata, (this_year + 1)::INT AS gap_from,
       (next_year - 1)::INT AS gap_to, next_year - this_year - 1 AS n_years
FROM steps
WHERE next_year > this_year + 1
