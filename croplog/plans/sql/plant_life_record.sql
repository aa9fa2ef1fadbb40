WITH care AS (
  SELECT t.plant_id, count(DISTINCT t.tended_id) AS visits,
         min(t.recorded_date) FILTER (WHERE a.planted) AS first_planted,
         max(t.recorded_date) FILTER (WHERE a.watered) AS last_watered,
         max(t.recorded_date) FILTER (WHERE a.fertilized) AS last_fertilized,
         max(t.recorded_date) FILTER (WHERE a.depested) AS last_depested
  FROM tended t LEFT JOIN care_action a USING (action_id) GROUP BY t.plant_id
), amounts AS (
  SELECT plant_id, count(*) AS harvests, sum(num_harvest) AS total_harvest, sum(num_waste) AS total_waste
  FROM harvest GROUP BY plant_id
)
SELECT p.plant_id, y.plant_name, y.plant_breed, l.field_name, l.field_column, l.field_row, coalesce(c.visits, 0),
       c.first_planted, c.last_watered, c.last_fertilized, c.last_depested, coalesce(a.harvests, 0),
       coalesce(a.total_harvest, 0), coalesce(a.total_waste, 0)
FROM plant p LEFT JOIN plant_type y USING (plant_type_id) LEFT JOIN field_location l USING (location_id)
LEFT JOIN care c ON c.plant_id = p.plant_id LEFT JOIN amounts a ON a.plant_id = p.plant_id
