WITH counts AS (
    SELECT tavola, count(*) AS source_rows, count(frequenza || territorio || sesso || time_period) AS fact_rows
    FROM lt_opinioni
    GROUP BY tavola
)
SELECT counts.*, coalesce(anchored, 0) AS anchor_rows, fact_rows - anchor_rows AS recovered_rows
FROM counts
LEFT JOIN (SELECT tavola, count(*) AS anchored FROM ${mart_opinions} GROUP BY tavola) USING (tavola)
