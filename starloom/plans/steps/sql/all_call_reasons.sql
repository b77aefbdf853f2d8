SELECT motivi_della_chiamata FROM lt_chiamate_vittime UNION SELECT motivi_della_chiamata FROM lt_vittime
