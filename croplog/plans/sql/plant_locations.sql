-- Each plant's field cell.
SELECT p.plant_id, l.field_name, l.field_column, l.field_row
FROM plant p JOIN field_location l ON p.location_id = l.location_id
