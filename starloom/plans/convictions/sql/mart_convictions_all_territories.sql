SELECT ids_reato, ids_sesso, ids_anno, numero_condanne FROM ${conviction_facts}
