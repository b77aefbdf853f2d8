SELECT typed AS provincia, count(*) AS n_answers,
       min(importato_il) AS first_seen, max(importato_il) AS last_seen
FROM ${unresolved_places}
GROUP BY typed
