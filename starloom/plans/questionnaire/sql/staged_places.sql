-- Every response with both places trimmed and their province codes spelt out.
WITH codes AS (SELECT lower(sigla) AS code, min(provincia) AS name FROM province_italiane GROUP BY ALL)
SELECT responses.* REPLACE (
    coalesce(home.name, trim(provincia_domicilio, ' ')) AS provincia_domicilio,
    coalesce(workplace.name, trim(provincia_ultimo_lavoro, ' ')) AS provincia_ultimo_lavoro
)
FROM lt_sondaggio AS responses
LEFT JOIN codes AS home ON home.code = lower(trim(provincia_domicilio, ' '))
LEFT JOIN codes AS workplace ON workplace.code = lower(trim(provincia_ultimo_lavoro, ' '))
