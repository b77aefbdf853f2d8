SELECT * FROM lt_denunce_delitti
QUALIFY row_number() OVER (
    PARTITION BY territorio, indicatore, tipo_di_delitto, sesso, eta, time_period
    ORDER BY importato_il DESC, osservazione DESC NULLS LAST
) = 1
