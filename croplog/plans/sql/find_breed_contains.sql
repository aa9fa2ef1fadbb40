-- Entries whose breed contains 'Gold', case ignored.
SELECT plant_name, plant_breed, description FROM plant_type WHERE plant_breed ILIKE '%Gold%'
