SELECT nome_file, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (status = 'bad_number') AS n_bad_number, sum(osservazione)::BIGINT AS total
FROM estratti_csv
LEFT JOIN ${landing_load_extracts} USING (nome_file, n_riga)
GROUP BY nome_file
