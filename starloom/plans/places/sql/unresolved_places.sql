-- The place answers that are neither official nor have a decided correction.
SELECT * FROM ${typed_places}
WHERE official IS NULL
  AND NOT EXISTS (SELECT 1 FROM man_mapping_province WHERE originale = typed AND corretto IS NOT NULL)
