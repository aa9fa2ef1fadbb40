-- Live plants (archived = 0) of a known variety, with the variety's text as stored.
SELECT p.plant_id, t.plant_name, t.plant_breed, t.description
FROM plant p JOIN plant_type t ON p.plant_type_id = t.plant_type_id
WHERE p.archived = 0
