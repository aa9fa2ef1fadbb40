SELECT date_trunc('hour', recorded_date) AS hour_start, count(*) AS readings,
       avg(humidity) AS mean_humidity, avg(temperature) AS mean_temperature, avg(precipitation) AS mean_precipitation,
       avg(overcast) AS mean_overcast, avg(wind_speed) AS mean_wind_speed
FROM (SELECT DISTINCT * FROM weather) w GROUP BY 1
