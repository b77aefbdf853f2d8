SELECT regione, sesso, motivi_della_chiamata, time_period, numero_chiamate, source_system FROM ${mart_calls}
