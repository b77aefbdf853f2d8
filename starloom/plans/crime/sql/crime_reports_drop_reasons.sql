SELECT time_period, outcome, count(*) AS n_rows, sum(osservazione)::BIGINT AS total
FROM ${routed_reports}
GROUP BY ALL
