-- Live plants of a known variety that stand in an existing field cell.
SELECT p.plant_id, t.plant_name, l.field_name, l.field_column, l.field_row
FROM plant p
JOIN plant_type t ON p.plant_type_id = t.plant_type_id
JOIN field_location l ON p.location_id = l.location_id
WHERE p.archived = 0
