WITH counts AS (
    SELECT (SELECT count(*) FROM lt_vittime) AS source_rows, count(*) AS fact_rows FROM ${mart_victims}
)
SELECT *, source_rows = fact_rows AS balanced, fact_rows > 0 AS has_rows FROM counts
