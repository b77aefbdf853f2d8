SELECT table_name, time_period, count(*) AS n_rows, count(DISTINCT territorio) AS n_territories,
       (time_period IN (SELECT time_period FROM lt_vittime)) IS TRUE AS in_shared_years
FROM ${statistical_rows}
GROUP BY table_name, time_period
