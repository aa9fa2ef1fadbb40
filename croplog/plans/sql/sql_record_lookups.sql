SELECT 'weather_between' AS call, weather_id AS id, recorded_date AS event_time, NULL AS detail FROM weather
WHERE recorded_date BETWEEN TIMESTAMP '2019-12-08' AND TIMESTAMP '2019-12-31'
UNION ALL
SELECT 'conditions_between', plant_id, recorded_date, plant_condition FROM tended
WHERE recorded_date BETWEEN TIMESTAMP '2019-12-08' AND TIMESTAMP '2019-12-31'
UNION ALL
SELECT DISTINCT 'harvests_due', p.plant_id, t.recorded_date + to_days(y.days_to_harvest), NULL
FROM tended t JOIN plant p USING (plant_id) JOIN plant_type y USING (plant_type_id)
WHERE t.recorded_date + to_days(y.days_to_harvest) BETWEEN TIMESTAMP '2019-12-31' AND TIMESTAMP '2020-05-08'
UNION ALL
SELECT 'soil_by_ph', soil_cond_id, recorded_date, NULL FROM soil_condition WHERE ph BETWEEN 0 AND 5
UNION ALL
SELECT 'locations_by_type', p.plant_id, NULL, y.plant_name
FROM plant p JOIN plant_type y USING (plant_type_id) JOIN field_location l USING (location_id)
WHERE y.plant_name ILIKE '%omat%'
