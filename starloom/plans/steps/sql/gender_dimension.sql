SELECT member_key AS ids_genere, label AS genere FROM ${questionnaire_dimensions} WHERE dimension = 'genere'
