-- Every located plant paired with every distinct species name containing 'omat'.
SELECT DISTINCT p.plant_id, l.field_name, l.field_column, l.field_row, n.plant_name
FROM plant p
JOIN field_location l ON p.location_id = l.location_id
CROSS JOIN (SELECT DISTINCT plant_name FROM plant_type WHERE plant_name ILIKE '%omat%') n
