SELECT member_key AS ids_tipo_violenza, label AS tipo_violenza
FROM ${questionnaire_dimensions}
WHERE dimension = 'tipo_violenza'
