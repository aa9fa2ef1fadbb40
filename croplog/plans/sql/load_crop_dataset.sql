-- Every broken integrity rule of the nine record tables, each checked against its parents as given.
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
  UNION ALL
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
  UNION ALL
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
  UNION ALL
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
  UNION ALL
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
  UNION ALL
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
  UNION ALL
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
  UNION ALL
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
  UNION ALL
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
