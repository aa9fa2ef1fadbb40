WITH ranked AS (
  SELECT p.location_id, s.*,
         row_number() OVER (PARTITION BY p.location_id ORDER BY s.recorded_date DESC, s.soil_cond_id DESC) AS place
  FROM tended t JOIN plant p USING (plant_id) JOIN soil_condition s USING (soil_cond_id)
)
SELECT l.location_id, l.field_name, l.field_column, l.field_row, r.soil_cond_id, r.recorded_date, r.ph,
       r.moisture_lvl, r.nitrogen_lvl, r.phosphorus_lvl
FROM field_location l LEFT JOIN ranked r ON r.location_id = l.location_id AND r.place = 1
