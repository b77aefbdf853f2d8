WITH counts AS (
    SELECT (SELECT count(*) FROM lt_sondaggio) AS n_sondaggio,
           (SELECT count(*) FROM lt_opinioni) AS n_opinioni,
           (SELECT count(*) FROM lt_vittime) AS n_vittime,
           (SELECT count(*) FROM lt_chiamate_vittime) AS n_chiamate_vittime,
           (SELECT count(*) FROM lt_denunce_delitti) AS n_denunce_delitti,
           (SELECT count(*) FROM lt_condanne_reati_violenti) AS n_condanne_reati_violenti,
           (SELECT count(*) FROM lt_condanne) AS n_condanne,
           (SELECT count(*) FROM lt_popolazione) AS n_popolazione
)
SELECT *, least(*COLUMNS(*)) > 0 AS all_have_rows FROM counts
