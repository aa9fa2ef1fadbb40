-- The harvest table read back after publishing, unchanged.
SELECT harvest_id, plant_id, recorded_date, num_harvest, num_waste FROM harvest
