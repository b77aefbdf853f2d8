SELECT * FROM lt_condanne_reati_violenti WHERE territorio = 'Italia'
