-- All field cells.
SELECT location_id, field_column, field_row, field_name FROM field_location
