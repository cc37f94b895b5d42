SELECT station_code, sensor_code, observed_at, count(DISTINCT value) AS n_values, count(*) AS n,
       min(value) AS min_value, max(value) AS max_value
FROM clean
WHERE station_code IS NOT NULL AND sensor_code IS NOT NULL
GROUP BY ALL
HAVING n_values > 1
