SELECT * FROM lt_chiamate_vittime WHERE territorio IN ('Nord-ovest', 'Nord-est', 'Centro', 'Sud', 'Isole')
