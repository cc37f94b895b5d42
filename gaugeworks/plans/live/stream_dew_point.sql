WITH halves AS (
    SELECT station_code, observed_at, quantity,
           round(value * unit_factor + unit_shift, 6) AS base_value
    FROM live JOIN sensor_specs USING (sensor, unit)
    WHERE station_code IS NOT NULL AND base_value BETWEEN min_valid AND max_valid
),
pairs AS (
    SELECT station_code, observed_at,
           max(t.base_value) AS temperature, max(h.base_value) AS humidity
    FROM halves t JOIN halves h USING (station_code, observed_at)
    WHERE t.quantity = 'temperature' AND h.quantity = 'humidity' AND h.base_value > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (gamma), 243.12 * gamma / nullif(17.62 - gamma, 0) AS dew_point
FROM (
    SELECT *, ln(humidity / 100) + 17.62 * temperature / nullif(243.12 + temperature, 0) AS gamma
    FROM pairs
)
