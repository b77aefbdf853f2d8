SELECT DISTINCT coalesce(official, typed) AS provincia, official IS NULL AS err FROM ${typed_places}
