WITH visits AS (
    SELECT v.plant_id, v.recorded_date, coalesce(a.watered, FALSE) AS watered
    FROM tended v JOIN plant p ON p.plant_id = v.plant_id AND p.archived = 0 LEFT JOIN care_action a ON a.action_id = v.action_id
), waterings AS (
    SELECT DISTINCT plant_id, recorded_date FROM visits WHERE watered
), waits AS (
    SELECT plant_id, recorded_date AS dry_since FROM waterings
    UNION SELECT plant_id, min(recorded_date) FROM visits GROUP BY plant_id
), ended AS (
    SELECT w.plant_id, w.dry_since, w.dry_since + INTERVAL 336 HOUR AS alert_time, min(n.recorded_date) AS withdrawn
    FROM waits w LEFT JOIN waterings n ON n.plant_id = w.plant_id AND n.recorded_date > w.dry_since
    GROUP BY w.plant_id, w.dry_since
)
SELECT plant_id, dry_since, alert_time, withdrawn FROM ended
WHERE (withdrawn IS NULL OR withdrawn > alert_time) AND alert_time <= (SELECT max(recorded_date) FROM tended)
