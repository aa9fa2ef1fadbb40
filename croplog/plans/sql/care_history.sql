-- Distinct visits of known plants with action flags and soil reading.
SELECT t.tended_id, t.plant_id, t.recorded_date, t.plant_condition,
       a.planted, a.watered, a.fertilized, a.depested, a.no_action, s.ph, s.moisture_lvl
FROM (SELECT DISTINCT * FROM tended) t
LEFT JOIN care_action a ON t.action_id = a.action_id
LEFT JOIN soil_condition s ON t.soil_cond_id = s.soil_cond_id
WHERE t.plant_id IN (SELECT plant_id FROM plant)
