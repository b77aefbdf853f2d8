SELECT tavola, indicatore, voce, grado, territorio, time_period,
       max(osservazione) FILTER (sesso = 'Maschi') AS maschi,
       max(osservazione) FILTER (sesso = 'Femmine') AS femmine,
       maschi - femmine AS gap
FROM lt_opinioni
WHERE COLUMNS(['indicatore', 'voce', 'territorio', 'time_period']) IS NOT NULL
GROUP BY tavola, indicatore, voce, grado, territorio, time_period
HAVING gap IS NOT NULL
