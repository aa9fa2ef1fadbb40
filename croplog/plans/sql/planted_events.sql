-- Planting visits of known plants, one row per visit row.
SELECT t.plant_id, pt.plant_name, pt.plant_breed, t.recorded_date, TRUE AS planted
FROM tended t
JOIN care_action a ON t.action_id = a.action_id AND a.planted
JOIN plant p ON t.plant_id = p.plant_id
LEFT JOIN plant_type pt ON p.plant_type_id = pt.plant_type_id
