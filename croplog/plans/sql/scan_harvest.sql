-- The harvest table as stored.
SELECT harvest_id, plant_id, recorded_date, num_harvest, num_waste FROM harvest
