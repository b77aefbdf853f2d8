WITH split AS (
    SELECT id_riga, if(tipo_discriminazione = '', [], string_split(tipo_discriminazione, ',')) AS pieces
    FROM lt_sondaggio
)
SELECT id_riga, len(pieces)::INT AS n_items, to_json(pieces)::VARCHAR AS items
FROM split
