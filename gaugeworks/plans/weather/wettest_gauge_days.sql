WITH departments AS (
    SELECT station_code, department
    FROM clean
    WHERE department IS NOT NULL
    GROUP BY station_code, department
    QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY count(*) DESC, department) = 1
)
SELECT department, year(day)::INT AS year, month(day)::INT AS month,
       row_number() OVER (
           PARTITION BY department, year(day), month(day)
           ORDER BY total_mm DESC, day, station_code, sensor_code)::INT AS position,
       station_code, sensor_code, day, total_mm
FROM (SELECT * REPLACE (round(total_mm, 6) AS total_mm) FROM gauge_days)
LEFT JOIN departments USING (station_code)
WHERE total_mm > 0
QUALIFY position <= 3
