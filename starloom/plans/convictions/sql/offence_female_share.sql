WITH yearly AS (
    SELECT tipo_di_reato, time_period,
           max(osservazione) FILTER (sesso = 'Maschi') AS maschi,
           max(osservazione) FILTER (sesso = 'Femmine') AS femmine
    FROM lt_condanne_reati_violenti
    WHERE COLUMNS(*) IS NOT NULL AND territorio = 'Italia'
    GROUP BY ALL
    HAVING maschi IS NOT NULL AND femmine IS NOT NULL
)
SELECT *, femmine / nullif(maschi + femmine, 0) AS female_share,
       (
           SELECT sum(span.femmine) / nullif(sum(span.maschi + span.femmine), 0)
           FROM yearly AS span
           WHERE span.tipo_di_reato = yearly.tipo_di_reato
             AND yearly.time_period::BIGINT - span.time_period BETWEEN 0 AND 2
       ) AS female_share_3y
FROM yearly
