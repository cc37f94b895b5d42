SELECT station_code, hour_start,
       avg(base_value) FILTER (quantity = 'temperature') AS temperature,
       avg(base_value) FILTER (quantity = 'humidity') AS humidity,
       avg(base_value) FILTER (quantity = 'pressure') AS pressure,
       avg(base_value) FILTER (quantity = 'wind_speed') AS wind_speed,
       avg(base_value) FILTER (quantity = 'river_level') AS river_level,
       max(sensor_total) FILTER (quantity = 'precipitation') AS precipitation,
       count(*) AS n
FROM (
    SELECT *, date_trunc('hour', observed_at) AS hour_start,
           sum(base_value) OVER (
               PARTITION BY station_code, hour_start, quantity, sensor) AS sensor_total
    FROM converted
    WHERE is_plausible AND station_code IS NOT NULL
)
GROUP BY ALL
