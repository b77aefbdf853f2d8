WITH spellings AS ${place_spellings}
SELECT id_riga, provincia_domicilio, provincia_ultimo_lavoro,
       coalesce(home.ids_provincia, -1) AS ids_provincia_domicilio,
       coalesce(workplace.ids_provincia, -1) AS ids_provincia_ultimo_lavoro
FROM ${staged_places}
LEFT JOIN spellings AS home ON home.spelling = lower(provincia_domicilio)
LEFT JOIN spellings AS workplace ON workplace.spelling = lower(provincia_ultimo_lavoro)
