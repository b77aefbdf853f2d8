SELECT * EXCLUDE (id_riga, n_copies) FROM ${questionnaire_staging}
