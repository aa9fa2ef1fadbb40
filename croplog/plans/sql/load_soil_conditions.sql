-- Every broken integrity rule of soil_condition, one row per (row_key, column_name, rule).
SELECT DISTINCT * FROM (
  SELECT 'soil_condition' AS "table", soil_cond_id AS row_key, 'soil_cond_id' AS column_name, 'not_null' AS rule FROM soil_condition WHERE soil_cond_id IS NULL
  UNION ALL
  SELECT 'soil_condition' AS "table", soil_cond_id AS row_key, 'recorded_date' AS column_name, 'not_null' AS rule FROM soil_condition WHERE recorded_date IS NULL
  UNION ALL
  SELECT 'soil_condition' AS "table", soil_cond_id AS row_key, 'ph' AS column_name, 'not_null' AS rule FROM soil_condition WHERE ph IS NULL
  UNION ALL
  SELECT 'soil_condition' AS "table", soil_cond_id AS row_key, 'moisture_lvl' AS column_name, 'not_null' AS rule FROM soil_condition WHERE moisture_lvl IS NULL
  UNION ALL
  SELECT 'soil_condition' AS "table", soil_cond_id AS row_key, 'nitrogen_lvl' AS column_name, 'not_null' AS rule FROM soil_condition WHERE nitrogen_lvl IS NULL
  UNION ALL
  SELECT 'soil_condition' AS "table", soil_cond_id AS row_key, 'phosphorus_lvl' AS column_name, 'not_null' AS rule FROM soil_condition WHERE phosphorus_lvl IS NULL
  UNION ALL
  SELECT 'soil_condition', soil_cond_id, 'soil_cond_id', 'duplicate_key' FROM soil_condition WHERE soil_cond_id IS NOT NULL GROUP BY soil_cond_id HAVING count(*) > 1
  UNION ALL
  SELECT 'soil_condition', soil_cond_id, 'soil_cond_id', 'zero_key' FROM soil_condition WHERE soil_cond_id = 0
) v
