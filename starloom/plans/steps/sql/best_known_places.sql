SELECT id_riga,
       CASE
           WHEN provincia_ultimo_lavoro <> '' THEN provincia_ultimo_lavoro
           WHEN provincia_domicilio <> '' THEN provincia_domicilio
           ELSE 'Provincia sconosciuta'
       END AS provincia
FROM ${trimmed_places}
