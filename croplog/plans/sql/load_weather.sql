-- Every broken integrity rule of weather, one row per (row_key, column_name, rule).
SELECT DISTINCT * FROM (
  SELECT 'weather' AS "table", weather_id AS row_key, 'weather_id' AS column_name, 'not_null' AS rule FROM weather WHERE weather_id IS NULL
  UNION ALL
  SELECT 'weather' AS "table", weather_id AS row_key, 'humidity' AS column_name, 'not_null' AS rule FROM weather WHERE humidity IS NULL
  UNION ALL
  SELECT 'weather' AS "table", weather_id AS row_key, 'temperature' AS column_name, 'not_null' AS rule FROM weather WHERE temperature IS NULL
  UNION ALL
  SELECT 'weather' AS "table", weather_id AS row_key, 'precipitation' AS column_name, 'not_null' AS rule FROM weather WHERE precipitation IS NULL
  UNION ALL
  SELECT 'weather' AS "table", weather_id AS row_key, 'overcast' AS column_name, 'not_null' AS rule FROM weather WHERE overcast IS NULL
  UNION ALL
  SELECT 'weather' AS "table", weather_id AS row_key, 'wind_speed' AS column_name, 'not_null' AS rule FROM weather WHERE wind_speed IS NULL
  UNION ALL
  SELECT 'weather' AS "table", weather_id AS row_key, 'wind_direction' AS column_name, 'not_null' AS rule FROM weather WHERE wind_direction IS NULL
  UNION ALL
  SELECT 'weather' AS "table", weather_id AS row_key, 'recorded_date' AS column_name, 'not_null' AS rule FROM weather WHERE recorded_date IS NULL
  UNION ALL
  SELECT 'weather', weather_id, 'weather_id', 'duplicate_key' FROM weather WHERE weather_id IS NOT NULL GROUP BY weather_id HAVING count(*) > 1
  UNION ALL
  SELECT 'weather', weather_id, 'weather_id', 'zero_key' FROM weather WHERE weather_id = 0
  UNION ALL
  SELECT 'weather', weather_id, 'wind_direction', 'too_wide' FROM weather WHERE length(rtrim(wind_direction)) > 2
) v
