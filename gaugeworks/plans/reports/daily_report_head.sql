SELECT year, month, day, sensor, avg(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, stddev_samp(value) AS stddev_value, count(*) AS n
FROM dated
GROUP BY ALL
ORDER BY year, month, day, sensor NULLS FIRST
LIMIT 20
