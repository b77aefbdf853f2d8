SELECT valid_from AS importato_il, count(*) FILTER (version_no = 1) AS n_new,
       count(*) FILTER (version_no = 1 AND year(valid_from) - time_period > 1) AS n_late,
       count(*) FILTER (version_no > 1) AS n_revised
FROM ${crime_reports_revision_history}
GROUP BY valid_from
