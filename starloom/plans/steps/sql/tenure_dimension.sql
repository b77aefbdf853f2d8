SELECT member_key AS ids_durata_lavoro_in_azienda, label AS durata_lavoro_in_azienda
FROM ${questionnaire_dimensions}
WHERE dimension = 'durata_lavoro_in_azienda'
