WITH visits AS (
    SELECT v.tended_id, v.plant_id, v.recorded_date, regexp_replace(trim(upper(l.field_name)), ' +', ' ', 'g') AS field
    FROM (SELECT DISTINCT * FROM tended) v JOIN plant p ON p.plant_id = v.plant_id
    JOIN field_location l ON l.location_id = p.location_id
    WHERE l.field_name IS NOT NULL
), opened AS (
    SELECT *, coalesce(recorded_date - lag(recorded_date) OVER (PARTITION BY field ORDER BY recorded_date) >= INTERVAL 2 HOUR, TRUE) AS opens
    FROM visits
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY field ORDER BY recorded_date, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM opened
)
SELECT field, min(recorded_date) AS started, max(recorded_date) AS ended, count(*) AS visits, count(DISTINCT plant_id) AS plants
FROM numbered GROUP BY field, session
