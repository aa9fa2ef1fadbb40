-- Every broken integrity rule of field_location, one row per (row_key, column_name, rule).
SELECT DISTINCT * FROM (
  SELECT 'field_location' AS "table", location_id AS row_key, 'location_id' AS column_name, 'not_null' AS rule FROM field_location WHERE location_id IS NULL
  UNION ALL
  SELECT 'field_location' AS "table", location_id AS row_key, 'field_column' AS column_name, 'not_null' AS rule FROM field_location WHERE field_column IS NULL
  UNION ALL
  SELECT 'field_location' AS "table", location_id AS row_key, 'field_row' AS column_name, 'not_null' AS rule FROM field_location WHERE field_row IS NULL
  UNION ALL
  SELECT 'field_location' AS "table", location_id AS row_key, 'field_name' AS column_name, 'not_null' AS rule FROM field_location WHERE field_name IS NULL
  UNION ALL
  SELECT 'field_location', location_id, 'location_id', 'duplicate_key' FROM field_location WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
  UNION ALL
  SELECT 'field_location', location_id, 'location_id', 'zero_key' FROM field_location WHERE location_id = 0
  UNION ALL
  SELECT 'field_location', location_id, 'field_name', 'too_wide' FROM field_location WHERE length(rtrim(field_name)) > 30
) v
