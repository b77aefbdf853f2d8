-- The responses with their time of submission, or null unless it is exactly dd/MM/yyyy HH:mm:ss.
SELECT * EXCLUDE (parsed),
       if(strftime(parsed, '%d/%m/%Y %H:%M:%S') = inviato_il AND year(parsed) > 0, parsed, NULL) AS sent
FROM (SELECT *, try_strptime(inviato_il, '%d/%m/%Y %H:%M:%S') AS parsed FROM lt_sondaggio)
