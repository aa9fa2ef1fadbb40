-- Plants due between 2019-12-31 and 2020-05-08 with the field cell each stands in.
WITH due AS (
  SELECT DISTINCT t.plant_id, t.recorded_date + to_days(pt.days_to_harvest) AS harvest_date
  FROM tended t
  JOIN plant p ON t.plant_id = p.plant_id
  LEFT JOIN plant_type pt ON p.plant_type_id = pt.plant_type_id
  WHERE t.recorded_date + to_days(pt.days_to_harvest)
        BETWEEN TIMESTAMP '2019-12-31 00:00:00' AND TIMESTAMP '2020-05-08 00:00:00')
SELECT d.plant_id, d.harvest_date, l.field_name, l.field_column, l.field_row
FROM due d JOIN plant p ON d.plant_id = p.plant_id JOIN field_location l ON p.location_id = l.location_id
