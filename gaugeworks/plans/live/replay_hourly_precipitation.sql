SELECT date_trunc('hour', observed_at) AS window_start,
       date_trunc('hour', observed_at) + INTERVAL 1 HOUR AS window_end,
       department, avg(value) AS avg_precipitation, count(*) AS n
FROM valid
WHERE contains(sensor, 'PRECIPITACI')
GROUP BY ALL
