-- Years count from the one to forecast, which makes the forecast the line's intercept.
WITH points AS (
    SELECT *, numero_chiamate::HUGEINT AS y,
           time_period::HUGEINT - 1
               - max(time_period) OVER (PARTITION BY territorio, sesso, motivi_della_chiamata) AS x
    FROM ${current_calls}
    WHERE numero_chiamate IS NOT NULL
),
fitted AS (
    SELECT territorio, sesso, motivi_della_chiamata, count(*)::INT AS n_years, max(time_period) AS last_year,
           n_years * sum(x * x) - sum(x) * sum(x) AS spread,
           (n_years * sum(x * y) - sum(x) * sum(y)) / spread AS rise,
           (sum(y) * sum(x * x) - sum(x) * sum(x * y)) / spread AS intercept
    FROM points
    GROUP BY territorio, sesso, motivi_della_chiamata
    HAVING n_years >= 4
)
SELECT * EXCLUDE (spread, rise, intercept), if(abs(rise) < 1e-6, 0, rise) AS slope,
       if(intercept < 1e-6, 0, intercept) AS forecast
FROM fitted
