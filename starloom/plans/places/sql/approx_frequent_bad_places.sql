SELECT typed, count(*) AS n_answers, (sum(count(*)) OVER ())::BIGINT AS n_invalid
FROM ${typed_places}
WHERE official IS NULL AND typed <> ''
GROUP BY typed
QUALIFY n_answers >= 0.005 * n_invalid
