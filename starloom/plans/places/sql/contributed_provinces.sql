-- The labels that each place column adds to the province dimension.
WITH places AS ${typed_places}
SELECT place_column, official AS provincia FROM places WHERE official IS NOT NULL
UNION
SELECT place_column, corretto FROM places JOIN man_mapping_province ON originale = typed WHERE official IS NULL
