SELECT h.harvest_id, h.plant_id, h.recorded_date, max(v.recorded_date) AS last_treated, count(DISTINCT v.tended_id) AS treatments
FROM harvest h JOIN tended v ON v.plant_id = h.plant_id
    AND v.recorded_date BETWEEN h.recorded_date - INTERVAL 336 HOUR AND h.recorded_date
JOIN care_action a ON a.action_id = v.action_id AND a.depested
GROUP BY h.harvest_id, h.plant_id, h.recorded_date
