-- Every visit of a known plant plus the variety's days to harvest, time of day kept.
SELECT t.plant_id, pt.days_to_harvest, t.recorded_date AS date_planted,
       t.recorded_date + to_days(pt.days_to_harvest) AS harvest_date
FROM tended t
JOIN plant p ON t.plant_id = p.plant_id
LEFT JOIN plant_type pt ON p.plant_type_id = pt.plant_type_id
