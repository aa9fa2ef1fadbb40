-- Every broken integrity rule of tended, one row per (row_key, column_name, rule).
SELECT DISTINCT * FROM (
  SELECT 'tended' AS "table", tended_id AS row_key, 'tended_id' AS column_name, 'not_null' AS rule FROM tended WHERE tended_id IS NULL
  UNION ALL
  SELECT 'tended' AS "table", tended_id AS row_key, 'plant_id' AS column_name, 'not_null' AS rule FROM tended WHERE plant_id IS NULL
  UNION ALL
  SELECT 'tended' AS "table", tended_id AS row_key, 'action_id' AS column_name, 'not_null' AS rule FROM tended WHERE action_id IS NULL
  UNION ALL
  SELECT 'tended' AS "table", tended_id AS row_key, 'soil_cond_id' AS column_name, 'not_null' AS rule FROM tended WHERE soil_cond_id IS NULL
  UNION ALL
  SELECT 'tended' AS "table", tended_id AS row_key, 'recorded_date' AS column_name, 'not_null' AS rule FROM tended WHERE recorded_date IS NULL
  UNION ALL
  SELECT 'tended' AS "table", tended_id AS row_key, 'plant_condition' AS column_name, 'not_null' AS rule FROM tended WHERE plant_condition IS NULL
  UNION ALL
  SELECT 'tended', tended_id, 'tended_id', 'duplicate_key' FROM tended WHERE tended_id IS NOT NULL GROUP BY tended_id HAVING count(*) > 1
  UNION ALL
  SELECT 'tended', tended_id, 'tended_id', 'zero_key' FROM tended WHERE tended_id = 0
  UNION ALL
  SELECT 'tended', tended_id, 'plant_condition', 'too_wide' FROM tended WHERE length(rtrim(plant_condition)) > 30
  UNION ALL
  SELECT 'tended', tended_id, 'plant_id', 'orphan' FROM tended WHERE plant_id IS NOT NULL
    AND plant_id NOT IN (SELECT plant_id FROM plant WHERE plant_id IS NOT NULL)
  UNION ALL
  SELECT 'tended', tended_id, 'action_id', 'orphan' FROM tended WHERE action_id IS NOT NULL
    AND action_id NOT IN (SELECT action_id FROM care_action WHERE action_id IS NOT NULL)
  UNION ALL
  SELECT 'tended', tended_id, 'soil_cond_id', 'orphan' FROM tended WHERE soil_cond_id IS NOT NULL
    AND soil_cond_id NOT IN (SELECT soil_cond_id FROM soil_condition WHERE soil_cond_id IS NOT NULL)
) v
