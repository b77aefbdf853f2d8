SELECT row_number() OVER (ORDER BY tavola, voce NULLS LAST) AS ids_voce, tavola, voce
FROM lt_opinioni
GROUP BY tavola, voce
