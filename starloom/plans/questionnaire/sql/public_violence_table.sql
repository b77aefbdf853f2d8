WITH cells AS (
    SELECT provincia_ultimo_lavoro, genere, fascia_eta, count(*) AS n
    FROM ${mart_questionnaire}
    WHERE vittima_o_testimone_violenza_in_azienda LIKE 'Sì%'
    GROUP BY ALL
),
classified AS (
    SELECT *,
           CASE
               WHEN n < 5 THEN 'hidden_small'
               WHEN count(*) FILTER (n < 5) OVER (PARTITION BY provincia_ultimo_lavoro, genere) = 1
                   AND row_number() OVER (
                       PARTITION BY provincia_ultimo_lavoro, genere, n < 5 ORDER BY n, fascia_eta NULLS LAST
                   ) = 1 THEN 'hidden_extra'
               ELSE 'shown'
           END AS status
    FROM cells
)
SELECT * EXCLUDE (n), if(status = 'shown', n, NULL) AS n_responses FROM classified
