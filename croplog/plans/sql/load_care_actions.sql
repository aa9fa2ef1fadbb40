-- Every broken integrity rule of care_action, one row per (row_key, column_name, rule).
SELECT DISTINCT * FROM (
  SELECT 'care_action' AS "table", action_id AS row_key, 'action_id' AS column_name, 'not_null' AS rule FROM care_action WHERE action_id IS NULL
  UNION ALL
  SELECT 'care_action' AS "table", action_id AS row_key, 'planted' AS column_name, 'not_null' AS rule FROM care_action WHERE planted IS NULL
  UNION ALL
  SELECT 'care_action' AS "table", action_id AS row_key, 'watered' AS column_name, 'not_null' AS rule FROM care_action WHERE watered IS NULL
  UNION ALL
  SELECT 'care_action' AS "table", action_id AS row_key, 'fertilized' AS column_name, 'not_null' AS rule FROM care_action WHERE fertilized IS NULL
  UNION ALL
  SELECT 'care_action' AS "table", action_id AS row_key, 'depested' AS column_name, 'not_null' AS rule FROM care_action WHERE depested IS NULL
  UNION ALL
  SELECT 'care_action' AS "table", action_id AS row_key, 'no_action' AS column_name, 'not_null' AS rule FROM care_action WHERE no_action IS NULL
  UNION ALL
  SELECT 'care_action', action_id, 'action_id', 'duplicate_key' FROM care_action WHERE action_id IS NOT NULL GROUP BY action_id HAVING count(*) > 1
  UNION ALL
  SELECT 'care_action', action_id, 'action_id', 'zero_key' FROM care_action WHERE action_id = 0
) v
