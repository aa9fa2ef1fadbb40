WITH plantings AS (
  SELECT t.plant_id, t.recorded_date FROM tended t JOIN care_action a USING (action_id) WHERE a.planted
), seasons AS (
  SELECT h.harvest_id, h.plant_id, h.recorded_date, h.num_harvest, y.days_to_harvest,
         (SELECT max(g.recorded_date) FROM plantings g
          WHERE g.plant_id = h.plant_id AND g.recorded_date <= h.recorded_date) AS planted_date
  FROM harvest h JOIN plant p USING (plant_id) LEFT JOIN plant_type y USING (plant_type_id)
), readings AS (SELECT DISTINCT * FROM weather)
SELECT s.harvest_id, s.plant_id, s.recorded_date, s.num_harvest, s.planted_date,
       date_sub('day', s.planted_date, s.recorded_date) AS days_grown, s.days_to_harvest,
       count(w.recorded_date) AS readings, avg(w.temperature) AS mean_temperature,
       avg(w.precipitation) AS mean_precipitation
FROM seasons s LEFT JOIN readings w ON w.recorded_date BETWEEN s.planted_date AND s.recorded_date
GROUP BY ALL
