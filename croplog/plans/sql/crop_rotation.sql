WITH planted AS (
  SELECT p.location_id, p.plant_id, min(t.recorded_date) AS planted, any_value(y.plant_name) AS plant_name
  FROM tended t
  JOIN care_action a ON a.action_id = t.action_id AND a.planted
  JOIN plant p ON p.plant_id = t.plant_id
  JOIN field_location l ON l.location_id = p.location_id
  LEFT JOIN plant_type y ON y.plant_type_id = p.plant_type_id
  GROUP BY p.location_id, p.plant_id
), in_turn AS (
  SELECT *, lag(plant_id) OVER w AS previous_plant_id, lag(plant_name) OVER w AS previous_name
  FROM planted WINDOW w AS (PARTITION BY location_id ORDER BY planted, plant_id)
)
SELECT *, lower(rtrim(plant_name, ' ')) = lower(rtrim(previous_name, ' ')) AS same_species FROM in_turn
