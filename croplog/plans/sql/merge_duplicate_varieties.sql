WITH grouped AS (
    SELECT plant_type_id, coalesce(min(plant_type_id) FILTER (NOT archived) OVER same, min(plant_type_id) OVER same) AS merged_into
    FROM plant_type WHERE plant_name IS NOT NULL AND plant_breed IS NOT NULL
    WINDOW same AS (PARTITION BY lower(rtrim(plant_name)), lower(rtrim(plant_breed)))
)
SELECT g.plant_type_id, g.merged_into, count(p.plant_id) AS plants
FROM grouped g LEFT JOIN plant p ON p.plant_type_id = g.plant_type_id
WHERE g.plant_type_id <> g.merged_into GROUP BY g.plant_type_id, g.merged_into
