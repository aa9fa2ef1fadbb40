-- Harvest and waste totals per variety and calendar month; amounts summed as exact decimals.
SELECT p.plant_type_id, t.plant_name, t.plant_breed,
       CAST(date_trunc('month', h.recorded_date) AS DATE) AS month,
       count(*) AS harvests,
       CAST(coalesce(sum(CAST(h.num_harvest AS DECIMAL(38, 3))), 0) AS DECIMAL(38, 3)) AS total_harvest,
       CAST(coalesce(sum(CAST(h.num_waste AS DECIMAL(38, 3))), 0) AS DECIMAL(38, 3)) AS total_waste
FROM harvest h
JOIN plant p ON p.plant_id = h.plant_id
JOIN plant_type t ON t.plant_type_id = p.plant_type_id
GROUP BY p.plant_type_id, t.plant_name, t.plant_breed, CAST(date_trunc('month', h.recorded_date) AS DATE)
