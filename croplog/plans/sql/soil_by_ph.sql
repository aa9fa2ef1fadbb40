-- Soil samples with pH from 0.0 to 5.0, both included.
SELECT * FROM soil_condition WHERE ph BETWEEN 0.0 AND 5.0
