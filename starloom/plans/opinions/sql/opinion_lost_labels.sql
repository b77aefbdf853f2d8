SELECT dimension, label, count(*) AS n_rows
FROM (SELECT * REPLACE (time_period::VARCHAR AS time_period) FROM lt_opinioni)
UNPIVOT (label FOR dimension IN (frequenza, territorio, sesso, time_period))
GROUP BY dimension, label
HAVING bool_and(tavola <> 'accettabilita_stereotipi')
