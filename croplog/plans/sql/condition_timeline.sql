WITH notes AS (
  SELECT DISTINCT tended_id, plant_id, recorded_date, action_id, soil_cond_id, plant_condition,
         regexp_replace(upper(plant_condition), '[^\p{L}]', '', 'g') AS word
  FROM tended WHERE plant_id IN (SELECT plant_id FROM plant)
), visits AS (
  SELECT plant_id, tended_id, recorded_date,
         CASE WHEN word IN ('HEALTHY', 'WILTED', 'BURNT', 'INFESTED', 'DEHYDRATED') THEN word
              WHEN word IN ('OK', 'OKAY', 'FINE', 'GOOD') THEN 'HEALTHY' END AS condition
  FROM notes
), steps AS (
  SELECT *, CASE WHEN condition = lag(condition) OVER (PARTITION BY plant_id ORDER BY recorded_date, tended_id)
                 THEN 0 ELSE 1 END AS step
  FROM visits WHERE condition IS NOT NULL
), numbered AS (
  SELECT *, sum(step) OVER (PARTITION BY plant_id ORDER BY recorded_date, tended_id ROWS UNBOUNDED PRECEDING) AS spell
  FROM steps
), spells AS (
  SELECT plant_id, spell::BIGINT AS spell, min(condition) AS condition, min(recorded_date) AS first_visit,
         max(recorded_date) AS last_visit, count(*) AS visits
  FROM numbered GROUP BY plant_id, spell
)
SELECT *, lead(first_visit) OVER (PARTITION BY plant_id ORDER BY spell) AS next_visit FROM spells
