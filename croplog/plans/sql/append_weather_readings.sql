WITH delivered AS (
  SELECT *, rtrim(wind_direction, ' ') AS direction, count(*) OVER (PARTITION BY weather_id) AS copies,
         try_strptime(trim(recorded_date, ' '), ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S',
                                                 '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS read_at
  FROM weather_edits
)
SELECT * FROM weather
UNION ALL
SELECT weather_id, humidity, temperature, precipitation, overcast, wind_speed, rpad(direction, 2, ' '), read_at
FROM delivered
WHERE weather_id <> 0 AND copies = 1 AND weather_id NOT IN (SELECT weather_id FROM weather) AND length(direction) <= 2
  AND read_at IS NOT NULL AND humidity IS NOT NULL AND temperature IS NOT NULL AND precipitation IS NOT NULL
  AND overcast IS NOT NULL AND wind_speed IS NOT NULL
