WITH notes AS (
  SELECT DISTINCT tended_id, plant_id, recorded_date, action_id, soil_cond_id, plant_condition,
         regexp_replace(upper(plant_condition), '[^\p{L}]', '', 'g') AS word
  FROM tended WHERE plant_id IN (SELECT plant_id FROM plant)
), visits AS (
  SELECT n.*, coalesce(watered, false) AS watered, coalesce(fertilized, false) AS fertilized,
         coalesce(depested, false) AS depested,
         CASE WHEN word IN ('HEALTHY', 'WILTED', 'BURNT', 'INFESTED', 'DEHYDRATED') THEN word
              WHEN word IN ('OK', 'OKAY', 'FINE', 'GOOD') THEN 'HEALTHY' END AS condition
  FROM notes n LEFT JOIN care_action a USING (action_id)
), pairs AS (
  SELECT *, lead(condition) OVER w AS next_condition,
         epoch_us(lead(recorded_date) OVER w) - epoch_us(recorded_date) AS micros
  FROM visits WHERE condition IS NOT NULL
  WINDOW w AS (PARTITION BY plant_id ORDER BY recorded_date, tended_id)
)
SELECT condition, watered, fertilized, depested, next_condition, count(*) AS visits,
       sum(micros)::DOUBLE / count(*) / 86400000000 AS mean_days
FROM pairs WHERE next_condition IS NOT NULL
GROUP BY ALL
