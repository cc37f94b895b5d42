WITH departments AS (
    SELECT station_code, department
    FROM clean
    WHERE department IS NOT NULL
    GROUP BY station_code, department
    QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY count(*) DESC, department) = 1
),
hours AS (
    SELECT station_code, quantity, hour_start,
           if(quantity = 'precipitation', max(of_sensor), avg(base_value)) AS value
    FROM (
        SELECT *, date_trunc('hour', observed_at) AS hour_start, sum(base_value) OVER (
                   PARTITION BY station_code, quantity, sensor, hour_start) AS of_sensor
        FROM converted
        WHERE is_plausible AND station_code IS NOT NULL
    )
    GROUP BY station_code, quantity, hour_start
),
days AS (
    SELECT station_code, quantity, hour_start::DATE AS day,
           if(quantity = 'precipitation', sum(value), avg(value)) AS value,
           if(quantity = 'precipitation', sum(normal), avg(normal)) AS normal
    FROM (
        SELECT *, avg(value) OVER (
                   PARTITION BY station_code, quantity, month(hour_start), hour(hour_start)) AS normal
        FROM hours
    )
    GROUP BY station_code, quantity, day
)
SELECT department, quantity, day, count(*) AS n_stations, avg(value) AS avg_value,
       avg(normal) AS normal_value, avg_value - normal_value AS anomaly
FROM days LEFT JOIN departments USING (station_code)
GROUP BY department, quantity, day
