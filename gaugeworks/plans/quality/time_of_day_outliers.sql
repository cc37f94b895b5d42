WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY station_code, sensor_code, block) AS median_value
    FROM (SELECT *, (hour(observed_at) // 3)::INT AS block FROM points)
),
spread AS (
    SELECT *, median(abs(value - median_value)) OVER peers AS mad, count(*) OVER peers AS n
    FROM centred
    WINDOW peers AS (PARTITION BY station_code, sensor_code, block)
)
SELECT * EXCLUDE (n), (value - median_value) / nullif(mad, 0) AS score
FROM spread
WHERE n >= 10 AND mad > 0.000001 AND round(abs(score), 6) > 5
