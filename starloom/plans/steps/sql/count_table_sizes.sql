SELECT n_chiamate_vittime AS chiamate, n_vittime AS vittime, n_denunce_delitti AS denunce,
       n_condanne_reati_violenti AS condanne
FROM ${landing_table_counts}
