WITH sensor_hours AS (
    SELECT station_code, date_trunc('hour', observed_at) AS hour, quantity, sensor, unit,
           max(base_value) AS highest, sum(base_value) AS total
    FROM checked
    WHERE fault IS NULL
    GROUP BY ALL
),
hours AS (
    SELECT station_code, hour, max(highest) FILTER (quantity = 'river_level') AS level,
           max(total) FILTER (quantity = 'precipitation') AS rain
    FROM sensor_hours
    GROUP BY ALL
),
thresholds AS (
    SELECT station_code, list(level ORDER BY level)[(9 * count(*) + 9) // 10] AS threshold_m
    FROM hours
    WHERE level IS NOT NULL
    GROUP BY ALL
),
high AS (
    SELECT *, hour - lag(hour) OVER (PARTITION BY station_code ORDER BY hour) > INTERVAL 3 HOUR
                  AS follows_dip
    FROM hours JOIN thresholds USING (station_code)
    WHERE level > threshold_m
),
episodes AS (
    SELECT station_code, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours,
           threshold_m, max(level) AS peak_m, first(hour ORDER BY level DESC, hour) AS peak_hour
    FROM (
        SELECT *, count(*) FILTER (follows_dip) OVER (PARTITION BY station_code ORDER BY hour)
                      AS episode
        FROM high
    )
    GROUP BY station_code, threshold_m, episode
)
SELECT e.*, sum(h.rain) AS rain_24h_mm
FROM episodes e JOIN hours h USING (station_code)
WHERE h.hour BETWEEN e.peak_hour - INTERVAL 23 HOUR AND e.peak_hour
GROUP BY ALL
