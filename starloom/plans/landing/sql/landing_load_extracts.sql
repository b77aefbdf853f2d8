WITH matched AS (
    SELECT nome_file, n_riga, regexp_full_match(riga, '(("([^"]|"")*"|[^,"]*),){4}("([^"]|"")*"|[^,"]*)') AS fits,
           regexp_extract_all(riga || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields
    FROM estratti_csv
    WHERE n_riga > 1
),
unquoted AS (
    SELECT *, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '\N') FOR f IN fields] AS texts
    FROM matched
),
classified AS (
    SELECT *,
           if(regexp_full_match(texts[4], '-?[0-9]+'), try_cast(texts[4] AS INT), NULL) AS period,
           if(regexp_full_match(texts[5], '-?[0-9]+'), try_cast(texts[5] AS BIGINT), NULL) AS figure,
           CASE
               WHEN NOT fits THEN 'bad_shape'
               WHEN (texts[4] <> '' AND period IS NULL) OR (texts[5] <> '' AND figure IS NULL) THEN 'bad_number'
               ELSE 'ok'
           END AS status
    FROM unquoted
)
SELECT nome_file, n_riga, status, texts[1] AS territorio, texts[2] AS tipo_di_reato, texts[3] AS sesso,
       period AS time_period, figure AS osservazione
FROM classified
WHERE status = 'ok'
UNION ALL BY NAME
SELECT nome_file, n_riga, status FROM classified WHERE status <> 'ok'
