-- For every visit row, the latest weather reading at or before it (ties: larger key, then larger values).
WITH u AS (
  SELECT recorded_date AS ts, 0 AS kind, CAST(NULL AS BIGINT) AS tended_id, CAST(NULL AS BIGINT) AS plant_id,
         {'reading_date': recorded_date, 'weather_id': weather_id, 'humidity': humidity, 'temperature': temperature,
          'precipitation': precipitation, 'overcast': overcast, 'wind_speed': wind_speed,
          'wind_direction': wind_direction} AS reading
  FROM weather WHERE recorded_date IS NOT NULL
  UNION ALL
  SELECT recorded_date, 1, tended_id, plant_id, NULL FROM tended),
c AS (
  SELECT tended_id, plant_id, ts, kind,
         last_value(reading IGNORE NULLS) OVER (
           ORDER BY ts, kind, reading.weather_id NULLS FIRST, reading.humidity NULLS FIRST,
                    reading.temperature NULLS FIRST, reading.precipitation NULLS FIRST,
                    reading.overcast NULLS FIRST, reading.wind_speed NULLS FIRST, reading.wind_direction NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
  FROM u)
SELECT tended_id, plant_id, ts AS recorded_date, r.weather_id, r.humidity, r.temperature, r.precipitation, r.overcast,
       r.wind_speed, r.wind_direction, r.reading_date
FROM c WHERE kind = 1
