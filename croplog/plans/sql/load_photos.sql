-- Every broken integrity rule of photo, one row per (row_key, column_name, rule).
SELECT DISTINCT * FROM (
  SELECT 'photo' AS "table", photo_id AS row_key, 'photo_id' AS column_name, 'not_null' AS rule FROM photo WHERE photo_id IS NULL
  UNION ALL
  SELECT 'photo' AS "table", photo_id AS row_key, 'photo_path' AS column_name, 'not_null' AS rule FROM photo WHERE photo_path IS NULL
  UNION ALL
  SELECT 'photo' AS "table", photo_id AS row_key, 'width' AS column_name, 'not_null' AS rule FROM photo WHERE width IS NULL
  UNION ALL
  SELECT 'photo' AS "table", photo_id AS row_key, 'height' AS column_name, 'not_null' AS rule FROM photo WHERE height IS NULL
  UNION ALL
  SELECT 'photo', photo_id, 'photo_id', 'duplicate_key' FROM photo WHERE photo_id IS NOT NULL GROUP BY photo_id HAVING count(*) > 1
  UNION ALL
  SELECT 'photo', photo_id, 'photo_id', 'zero_key' FROM photo WHERE photo_id = 0
  UNION ALL
  SELECT 'photo', photo_id, 'photo_path', 'too_wide' FROM photo WHERE length(rtrim(photo_path)) > 60
) v
