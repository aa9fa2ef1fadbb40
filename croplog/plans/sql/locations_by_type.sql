-- Located plants whose own variety's species name contains 'omat', case ignored.
SELECT DISTINCT p.plant_id, l.field_name, l.field_column, l.field_row, t.plant_name
FROM plant p
JOIN field_location l ON p.location_id = l.location_id
JOIN plant_type t ON p.plant_type_id = t.plant_type_id
WHERE t.plant_name ILIKE '%omat%'
