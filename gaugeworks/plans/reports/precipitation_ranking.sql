SELECT department, avg(value) AS avg_precipitation_mm
FROM clean
WHERE contains(sensor, 'PRECIPITACI')
GROUP BY ALL
