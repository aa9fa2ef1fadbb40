-- The four standing catalogue lookups, tagged by call.
SELECT 'find_breed_contains' AS call, plant_name, plant_breed, description FROM plant_type WHERE plant_breed ILIKE '%Gold%'
UNION ALL
SELECT 'find_breed_exact', plant_name, plant_breed, description FROM plant_type
WHERE lower(rtrim(plant_breed)) = lower(rtrim('Roma'))
UNION ALL
SELECT 'find_type_contains', plant_name, plant_breed, description FROM plant_type WHERE plant_name ILIKE '%umbe%'
UNION ALL
SELECT 'find_type_exact', plant_name, plant_breed, description FROM plant_type
WHERE lower(rtrim(plant_name)) = lower(rtrim('Tomato'))
