-- Every broken integrity rule of plant_type, one row per (row_key, column_name, rule).
SELECT DISTINCT * FROM (
  SELECT 'plant_type' AS "table", plant_type_id AS row_key, 'plant_type_id' AS column_name, 'not_null' AS rule FROM plant_type WHERE plant_type_id IS NULL
  UNION ALL
  SELECT 'plant_type' AS "table", plant_type_id AS row_key, 'plant_name' AS column_name, 'not_null' AS rule FROM plant_type WHERE plant_name IS NULL
  UNION ALL
  SELECT 'plant_type' AS "table", plant_type_id AS row_key, 'plant_breed' AS column_name, 'not_null' AS rule FROM plant_type WHERE plant_breed IS NULL
  UNION ALL
  SELECT 'plant_type' AS "table", plant_type_id AS row_key, 'days_to_harvest' AS column_name, 'not_null' AS rule FROM plant_type WHERE days_to_harvest IS NULL
  UNION ALL
  SELECT 'plant_type' AS "table", plant_type_id AS row_key, 'description' AS column_name, 'not_null' AS rule FROM plant_type WHERE description IS NULL
  UNION ALL
  SELECT 'plant_type' AS "table", plant_type_id AS row_key, 'archived' AS column_name, 'not_null' AS rule FROM plant_type WHERE archived IS NULL
  UNION ALL
  SELECT 'plant_type', plant_type_id, 'plant_type_id', 'duplicate_key' FROM plant_type WHERE plant_type_id IS NOT NULL GROUP BY plant_type_id HAVING count(*) > 1
  UNION ALL
  SELECT 'plant_type', plant_type_id, 'plant_type_id', 'zero_key' FROM plant_type WHERE plant_type_id = 0
  UNION ALL
  SELECT 'plant_type', plant_type_id, 'plant_name', 'too_wide' FROM plant_type WHERE length(rtrim(plant_name)) > 40
  UNION ALL
  SELECT 'plant_type', plant_type_id, 'plant_breed', 'too_wide' FROM plant_type WHERE length(rtrim(plant_breed)) > 40
  UNION ALL
  SELECT 'plant_type', plant_type_id, 'description', 'too_wide' FROM plant_type WHERE length(rtrim(description)) > 1000
) v
