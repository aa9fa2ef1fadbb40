-- Add commands of the variety batch: accepted ones get the highest catalogue key plus their rank by seq.
WITH adds AS (
  SELECT seq,
         coalesce(plant_name IS NOT NULL AND plant_breed IS NOT NULL AND days_to_harvest IS NOT NULL
                  AND description IS NOT NULL AND length(rtrim(plant_name)) <= 40
                  AND length(rtrim(plant_breed)) <= 40 AND length(rtrim(description)) <= 1000, false) AS accepted
  FROM type_edits WHERE plant_type_id = 0)
SELECT seq,
       CASE WHEN accepted THEN (SELECT max(plant_type_id) FROM plant_type)
                               + row_number() OVER (PARTITION BY accepted ORDER BY seq) END AS plant_type_id,
       accepted
FROM adds
