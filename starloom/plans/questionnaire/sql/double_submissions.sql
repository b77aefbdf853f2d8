WITH responses AS (
    SELECT id_riga, sent, list_value(*COLUMNS(* EXCLUDE (id_riga, inviato_il, importato_il, sent))) AS answers
    FROM ${timed_responses}
    WHERE sent IS NOT NULL
),
steps AS (
    SELECT *, sent > lag(sent) OVER (PARTITION BY answers ORDER BY sent) + INTERVAL 60 SECOND AS opens
    FROM responses
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY answers ORDER BY sent) AS burst FROM steps)
SELECT first(id_riga ORDER BY sent, id_riga) AS first_id, count(*) AS n_responses,
       min(sent) AS first_sent, max(sent) AS last_sent
FROM numbered
GROUP BY answers, burst
HAVING count(DISTINCT sent) > 1
