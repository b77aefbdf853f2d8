SELECT * FROM lt_condanne_reati_violenti
