-- Every broken integrity rule of harvest, one row per (row_key, column_name, rule).
SELECT DISTINCT * FROM (
  SELECT 'harvest' AS "table", harvest_id AS row_key, 'harvest_id' AS column_name, 'not_null' AS rule FROM harvest WHERE harvest_id IS NULL
  UNION ALL
  SELECT 'harvest' AS "table", harvest_id AS row_key, 'plant_id' AS column_name, 'not_null' AS rule FROM harvest WHERE plant_id IS NULL
  UNION ALL
  SELECT 'harvest' AS "table", harvest_id AS row_key, 'recorded_date' AS column_name, 'not_null' AS rule FROM harvest WHERE recorded_date IS NULL
  UNION ALL
  SELECT 'harvest' AS "table", harvest_id AS row_key, 'num_harvest' AS column_name, 'not_null' AS rule FROM harvest WHERE num_harvest IS NULL
  UNION ALL
  SELECT 'harvest' AS "table", harvest_id AS row_key, 'num_waste' AS column_name, 'not_null' AS rule FROM harvest WHERE num_waste IS NULL
  UNION ALL
  SELECT 'harvest', harvest_id, 'harvest_id', 'duplicate_key' FROM harvest WHERE harvest_id IS NOT NULL GROUP BY harvest_id HAVING count(*) > 1
  UNION ALL
  SELECT 'harvest', harvest_id, 'harvest_id', 'zero_key' FROM harvest WHERE harvest_id = 0
  UNION ALL
  SELECT 'harvest', harvest_id, 'plant_id', 'orphan' FROM harvest WHERE plant_id IS NOT NULL
    AND plant_id NOT IN (SELECT plant_id FROM plant WHERE plant_id IS NOT NULL)
) v
