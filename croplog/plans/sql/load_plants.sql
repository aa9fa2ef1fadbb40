-- Every broken integrity rule of plant, one row per (row_key, column_name, rule).
SELECT DISTINCT * FROM (
  SELECT 'plant' AS "table", plant_id AS row_key, 'plant_id' AS column_name, 'not_null' AS rule FROM plant WHERE plant_id IS NULL
  UNION ALL
  SELECT 'plant' AS "table", plant_id AS row_key, 'plant_type_id' AS column_name, 'not_null' AS rule FROM plant WHERE plant_type_id IS NULL
  UNION ALL
  SELECT 'plant' AS "table", plant_id AS row_key, 'archived' AS column_name, 'not_null' AS rule FROM plant WHERE archived IS NULL
  UNION ALL
  SELECT 'plant', plant_id, 'plant_id', 'duplicate_key' FROM plant WHERE plant_id IS NOT NULL GROUP BY plant_id HAVING count(*) > 1
  UNION ALL
  SELECT 'plant', plant_id, 'plant_id', 'zero_key' FROM plant WHERE plant_id = 0
  UNION ALL
  SELECT 'plant', plant_id, 'plant_type_id', 'orphan' FROM plant WHERE plant_type_id IS NOT NULL
    AND plant_type_id NOT IN (SELECT plant_type_id FROM plant_type WHERE plant_type_id IS NOT NULL)
) v
