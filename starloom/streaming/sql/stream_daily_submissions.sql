SELECT sent::DATE AS sent_day, count(*) AS n_responses,
       count(*) FILTER (vittima_o_testimone_violenza_in_azienda LIKE 'Sì%') AS n_violence,
       count(*) FILTER (importato_il > sent + INTERVAL 168 HOUR) AS n_late
FROM ${timed_responses}
GROUP BY sent_day
