-- Each known plant's noted condition at its latest visit (ties broken by the larger visit key).
WITH ranked AS (
  SELECT t.plant_id, t.recorded_date, t.plant_condition,
         row_number() OVER (PARTITION BY t.plant_id ORDER BY t.recorded_date DESC, t.tended_id DESC) AS rn
  FROM tended t WHERE t.plant_id IN (SELECT plant_id FROM plant))
SELECT plant_id, recorded_date AS last_visit, plant_condition,
       CASE WHEN regexp_replace(upper(plant_condition), '[^A-Z]', '', 'g')
                 IN ('HEALTHY', 'WILTED', 'BURNT', 'INFESTED', 'DEHYDRATED')
            THEN regexp_replace(upper(plant_condition), '[^A-Z]', '', 'g')
            WHEN regexp_replace(upper(plant_condition), '[^A-Z]', '', 'g') IN ('OK', 'OKAY', 'FINE', 'GOOD')
            THEN 'HEALTHY' END AS condition
FROM ranked WHERE rn = 1
