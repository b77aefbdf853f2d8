SELECT count(*) AS n_rows FROM lt_denunce_delitti
