-- Distinct plants and projected harvest times between 2019-12-31 and 2020-05-08, both included.
SELECT DISTINCT t.plant_id, t.recorded_date + to_days(pt.days_to_harvest) AS harvest_date
FROM tended t
JOIN plant p ON t.plant_id = p.plant_id
LEFT JOIN plant_type pt ON p.plant_type_id = pt.plant_type_id
WHERE t.recorded_date + to_days(pt.days_to_harvest)
      BETWEEN TIMESTAMP '2019-12-31 00:00:00' AND TIMESTAMP '2020-05-08 00:00:00'
