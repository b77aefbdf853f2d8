SELECT 1 AS present WHERE EXISTS (FROM lt_denunce_delitti)
