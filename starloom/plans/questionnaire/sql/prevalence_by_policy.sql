WITH responses AS (
    SELECT trim(grandezza_azienda, ' ') AS company_size,
           trim(presenza_formazione_antidiscriminazione_in_azienda, ' ') AS training,
           trim(presenza_regolamenti_antidiscriminazione, ' ') AS rules,
           vittima_o_testimone_discriminazione_in_azienda AS answer
    FROM lt_sondaggio
),
shares AS (
    SELECT if(company_size <> '', company_size, 'Non indicato') AS company_size,
           if(training <> '', training, 'Non indicato') AS training,
           if(rules <> '', rules, 'Non indicato') AS rules,
           count(*) AS n_responses, count(*) FILTER (answer <> 'No') AS n_yes
    FROM responses
    WHERE answer LIKE 'Sì%' OR answer = 'No'
    GROUP BY ALL
),
terms AS (
    SELECT *, n_yes / n_responses AS share, 1.96::DOUBLE ^ 2 / n_responses AS z2n,
           sqrt(z2n * share * (1 - share) + z2n ^ 2 / 4) AS spread
    FROM shares
)
SELECT * EXCLUDE (z2n, spread), if(n_yes = 0, 0, (share + z2n / 2 - spread) / (1 + z2n)) AS share_low,
       (share + z2n / 2 + spread) / (1 + z2n) AS share_high
FROM terms
