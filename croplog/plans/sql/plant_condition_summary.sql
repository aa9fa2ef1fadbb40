-- Distinct visits per raw condition note, with the standard condition each note maps to.
SELECT plant_condition, count(*) AS visits,
       CASE WHEN regexp_replace(upper(plant_condition), '[^A-Z]', '', 'g')
                 IN ('HEALTHY', 'WILTED', 'BURNT', 'INFESTED', 'DEHYDRATED')
            THEN regexp_replace(upper(plant_condition), '[^A-Z]', '', 'g')
            WHEN regexp_replace(upper(plant_condition), '[^A-Z]', '', 'g') IN ('OK', 'OKAY', 'FINE', 'GOOD')
            THEN 'HEALTHY' END AS condition
FROM (SELECT DISTINCT tended_id, plant_condition FROM tended) GROUP BY plant_condition
