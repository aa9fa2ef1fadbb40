WITH seasons AS (
    SELECT h.harvest_id, h.plant_id, max(v.recorded_date)::DATE AS first_day, h.recorded_date::DATE AS last_day
    FROM harvest h SEMI JOIN plant p ON p.plant_id = h.plant_id
    JOIN tended v ON v.plant_id = h.plant_id AND v.recorded_date <= h.recorded_date
    JOIN care_action a ON a.action_id = v.action_id AND a.planted
    GROUP BY h.harvest_id, h.plant_id, h.recorded_date
), days AS (
    SELECT recorded_date::DATE AS day, min(temperature) AS low FROM weather WHERE temperature <= 32 GROUP BY 1
), spells AS (
    SELECT day, low, min(day) OVER (PARTITION BY run) AS spell_start, max(day) OVER (PARTITION BY run) AS spell_end
    FROM (SELECT *, day - row_number() OVER (ORDER BY day)::INT AS run FROM days) d
)
SELECT harvest_id, plant_id, spell_start, spell_end, count(*)::INT AS frost_days, min(low) AS lowest_temperature
FROM seasons JOIN spells ON day BETWEEN first_day AND last_day
GROUP BY harvest_id, plant_id, spell_start, spell_end
