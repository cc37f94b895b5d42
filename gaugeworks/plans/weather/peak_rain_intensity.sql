WITH periods AS (
    SELECT station_code, sensor_code, duration_hours, round(sum(value) OVER period, 6) AS peak_mm,
           observed_at AS peak_end, count(*) OVER period AS n
    FROM (SELECT *, unnest([1, 6, 24]) AS duration_hours FROM rain_points)
    WINDOW period AS (
        PARTITION BY station_code, sensor_code, duration_hours ORDER BY epoch(observed_at)
        RANGE BETWEEN duration_hours * 3600 - 1 PRECEDING AND CURRENT ROW)
)
SELECT * FROM periods
QUALIFY row_number() OVER (
    PARTITION BY station_code, sensor_code, duration_hours ORDER BY peak_mm DESC, peak_end) = 1
