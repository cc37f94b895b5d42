WITH readings AS (
    SELECT DISTINCT * EXCLUDE (file_id), year(observed_at)::INT AS year,
           month(observed_at)::INT AS month, day(observed_at)::INT AS day
    FROM valid_exported
),
limits AS (
    SELECT sensor, list(value ORDER BY value)[(count(*) + 99) // 100] AS p01,
           list(value ORDER BY value)[(count(*) * 99 + 99) // 100] AS p99
    FROM readings
    GROUP BY sensor
)
SELECT report, year, month, day, sensor, department, unit, n,
       avg_value, min_value, max_value, stddev_value, n_raw, n_outliers
FROM (
    SELECT 2 AS report, year, month, day, sensor, count(*) AS n, avg(value) AS avg_value,
           min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS stddev_value
    FROM readings GROUP BY year, month, day, sensor
    UNION ALL BY NAME
    SELECT 3 AS report, year, month, department, count(*) AS n, avg(value) AS avg_value,
           min(value) AS min_value, max(value) AS max_value
    FROM readings GROUP BY year, month, department
    UNION ALL BY NAME
    SELECT 4 AS report, department, count(*) AS n, avg(value) AS avg_value
    FROM readings WHERE contains(sensor, 'PRECIPITACI') GROUP BY department
    UNION ALL BY NAME
    SELECT 5 AS report, sensor, count(*) AS n,
           count(*) FILTER (value < p01 OR value > p99) AS n_outliers
    FROM readings LEFT JOIN limits USING (sensor) GROUP BY sensor
    UNION ALL BY NAME
    SELECT 6 AS report, count(*) AS n, (SELECT count(*) FROM exported) AS n_raw FROM readings
    UNION ALL BY NAME
    SELECT 7 AS report, sensor, count(*) AS n FROM readings GROUP BY sensor
    UNION ALL BY NAME
    SELECT 8 AS report, sensor, unit, count(*) AS n FROM readings GROUP BY sensor, unit
)
