-- Entries whose species name equals 'Tomato', case and trailing blanks ignored.
SELECT plant_name, plant_breed, description FROM plant_type
WHERE lower(rtrim(plant_name)) = lower(rtrim('Tomato'))
