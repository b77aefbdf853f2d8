SELECT * FROM lt_chiamate_vittime ANTI JOIN lt_vittime USING (motivi_della_chiamata)
