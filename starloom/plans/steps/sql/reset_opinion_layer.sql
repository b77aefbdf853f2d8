SELECT DISTINCT dimension,
       dense_rank() OVER (
           PARTITION BY dimension ORDER BY if(dimension = 'time_period', wave, 0) NULLS LAST, label NULLS LAST
       ) AS member_key,
       label
FROM (
    SELECT frequenza, territorio, sesso, time_period::VARCHAR AS time_period, time_period AS wave
    FROM lt_opinioni
    WHERE tavola = 'accettabilita_stereotipi'
)
UNPIVOT INCLUDE NULLS (label FOR dimension IN (frequenza, territorio, sesso, time_period))
