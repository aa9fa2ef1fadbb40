-- The whole catalogue, repeats and archived entries kept.
SELECT plant_name, plant_breed, description FROM plant_type
