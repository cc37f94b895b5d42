SELECT station_code, sensor_code, min(observed_at) AS run_start, max(observed_at) AS run_end,
       value, count(*) AS n
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_code, sensor_code ORDER BY observed_at)
           - row_number() OVER (PARTITION BY station_code, sensor_code, value ORDER BY observed_at)
           AS run
    FROM points
)
GROUP BY station_code, sensor_code, value, run
HAVING n >= 6 AND run_end - run_start >= INTERVAL 6 HOUR AND value <> 0
