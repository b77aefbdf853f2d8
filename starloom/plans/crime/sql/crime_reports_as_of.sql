SELECT * EXCLUDE (valid_from, valid_to), valid_to IS NOT NULL AS revised_since
FROM ${crime_reports_revision_history}
WHERE valid_from <= TIMESTAMP '2024-01-01'
QUALIFY version_no = max(version_no) OVER (
    PARTITION BY territorio, indicatore, tipo_di_delitto, sesso, eta, time_period
)
