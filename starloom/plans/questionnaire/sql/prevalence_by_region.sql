WITH responses AS (
    SELECT regione, genere, vittima_o_testimone_discriminazione_in_azienda AS discrimination,
           vittima_o_testimone_violenza_in_azienda AS violence
    FROM ${mart_questionnaire}
    LEFT JOIN ${province_regions} ON provincia = provincia_ultimo_lavoro
)
SELECT regione, genere, count(*) AS n_responses,
       count(*) FILTER (discrimination LIKE 'Sì%')
           / nullif(count(*) FILTER (discrimination LIKE 'Sì%' OR discrimination = 'No'), 0)
           AS discrimination_share,
       count(*) FILTER (violence LIKE 'Sì%')
           / nullif(count(*) FILTER (violence LIKE 'Sì%' OR violence = 'No'), 0) AS violence_share
FROM responses
GROUP BY regione, genere
