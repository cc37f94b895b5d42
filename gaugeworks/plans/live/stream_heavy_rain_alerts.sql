SELECT station_code, sensor_code, window_start, window_start + INTERVAL 3 HOUR AS window_end,
       round(sum(value), 6) AS total_mm, count(*) AS n
FROM (
    SELECT *, date_trunc('hour', observed_at) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM live_wet
)
GROUP BY station_code, sensor_code, window_start
HAVING total_mm >= 20
