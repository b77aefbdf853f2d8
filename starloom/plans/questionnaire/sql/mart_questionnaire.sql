PIVOT ${matched_answers}
ON question IN (
    'genere', 'fascia_eta', 'provincia_domicilio', 'grandezza_azienda', 'durata_lavoro_in_azienda',
    'provincia_ultimo_lavoro', 'vittima_o_testimone_discriminazione_in_azienda', 'tipo_discriminazione',
    'vittima_o_testimone_violenza_in_azienda', 'tipo_violenza',
    'presenza_formazione_antidiscriminazione_in_azienda', 'presenza_regolamenti_antidiscriminazione'
)
USING max(member)
GROUP BY id_riga
