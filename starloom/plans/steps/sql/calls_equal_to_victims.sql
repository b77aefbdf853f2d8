SELECT * FROM lt_chiamate_vittime AS calls
WHERE EXISTS (
    SELECT 1 FROM lt_vittime AS victims
    WHERE victims.territorio = calls.territorio AND victims.sesso = calls.sesso
      AND victims.motivi_della_chiamata = calls.motivi_della_chiamata
      AND victims.time_period = calls.time_period
      AND victims.osservazione IS NOT DISTINCT FROM calls.osservazione
)
