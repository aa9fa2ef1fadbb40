WITH visits AS (
    SELECT plant_id, tended_id FROM tended
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY recorded_date DESC, tended_id DESC) = 1
), harvests AS (
    SELECT plant_id, harvest_id FROM harvest
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY recorded_date DESC, harvest_id DESC) = 1
)
SELECT p.plant_id, p.plant_type_id, h.harvest_id, v.tended_id, p.location_id, p.photo_id, p.archived
FROM plant p LEFT JOIN visits v ON v.plant_id = p.plant_id LEFT JOIN harvests h ON h.plant_id = p.plant_id
