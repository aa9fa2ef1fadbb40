-- As the forecast, for planting visits only.
SELECT t.plant_id, pt.days_to_harvest, t.recorded_date AS date_planted,
       t.recorded_date + to_days(pt.days_to_harvest) AS harvest_date
FROM tended t
JOIN care_action a ON t.action_id = a.action_id AND a.planted
JOIN plant p ON t.plant_id = p.plant_id
LEFT JOIN plant_type pt ON p.plant_type_id = pt.plant_type_id
