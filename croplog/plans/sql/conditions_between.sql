-- Conditions noted at visits from 2019-12-08 to 2019-12-31 midnight, both included.
SELECT plant_id, recorded_date, plant_condition FROM tended
WHERE recorded_date BETWEEN TIMESTAMP '2019-12-08 00:00:00' AND TIMESTAMP '2019-12-31 00:00:00'
