WITH flows AS (
    SELECT provincia_domicilio, provincia_ultimo_lavoro, count(*) AS n_responses
    FROM ${mart_questionnaire}
    GROUP BY ALL
)
SELECT flows.*,
       flows.n_responses / sum(flows.n_responses) OVER (PARTITION BY flows.provincia_domicilio) AS share_of_home,
       coalesce(back.n_responses, 0) AS n_reverse
FROM flows
LEFT JOIN flows AS back
    ON back.provincia_domicilio IS NOT DISTINCT FROM flows.provincia_ultimo_lavoro
   AND back.provincia_ultimo_lavoro IS NOT DISTINCT FROM flows.provincia_domicilio
