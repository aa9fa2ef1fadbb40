-- Distinct visits of known plants whose known action has depested true.
SELECT DISTINCT t.plant_id, pt.plant_name, pt.plant_breed, t.recorded_date, TRUE AS depested
FROM tended t
JOIN care_action a ON t.action_id = a.action_id AND a.depested
JOIN plant p ON t.plant_id = p.plant_id
LEFT JOIN plant_type pt ON p.plant_type_id = pt.plant_type_id
