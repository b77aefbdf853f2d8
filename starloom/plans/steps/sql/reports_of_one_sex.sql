SELECT * FROM lt_denunce_delitti
WHERE upper(trim(sesso, ' ')) NOT IN ('', 'TOTALE', 'ENTRAMBI', 'TOT', 'TUTTI')
