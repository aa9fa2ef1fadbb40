-- Entries whose species name contains 'umbe', case ignored.
SELECT plant_name, plant_breed, description FROM plant_type WHERE plant_name ILIKE '%umbe%'
