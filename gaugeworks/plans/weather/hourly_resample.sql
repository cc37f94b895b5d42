WITH levels AS (
    SELECT station_code, sensor_code, observed_at, max(value) AS value
    FROM valid
    WHERE station_code IS NOT NULL AND sensor_code IS NOT NULL AND isfinite(value)
      AND NOT contains(upper(sensor), 'PRECIPITACI')
    GROUP BY ALL
),
segments AS (
    SELECT *, lead(observed_at) OVER in_order AS next_at, lead(value) OVER in_order AS next_value
    FROM levels
    WINDOW in_order AS (PARTITION BY station_code, sensor_code ORDER BY observed_at)
)
SELECT station_code, sensor_code, observed_at AS grid_time, value, false AS interpolated
FROM levels
WHERE observed_at = date_trunc('hour', observed_at)
UNION ALL
SELECT station_code, sensor_code, grid_time,
       value + (next_value - value) * epoch(grid_time - observed_at) / epoch(next_at - observed_at),
       true
FROM (
    SELECT *, date_trunc('hour', observed_at) + to_hours(unnest([1, 2, 3])) AS grid_time
    FROM segments
)
WHERE grid_time < next_at AND next_at - observed_at <= INTERVAL 3 HOUR
