SELECT id_riga, trim(provincia_domicilio, ' ') AS provincia_domicilio,
       trim(provincia_ultimo_lavoro, ' ') AS provincia_ultimo_lavoro
FROM lt_sondaggio
