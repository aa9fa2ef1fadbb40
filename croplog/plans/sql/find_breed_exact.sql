-- Entries whose breed equals 'Roma', case and trailing blanks ignored.
SELECT plant_name, plant_breed, description FROM plant_type
WHERE lower(rtrim(plant_breed)) = lower(rtrim('Roma'))
