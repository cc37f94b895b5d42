WITH sound AS (SELECT *, observed_at::DATE AS day FROM checked WHERE fault IS NULL),
warmth AS (
    SELECT station_code, day, min(base_value) AS min_temperature, max(base_value) AS max_temperature
    FROM sound
    WHERE quantity = 'temperature'
    GROUP BY ALL
    HAVING count(DISTINCT hour(observed_at)) >= 18
),
rain AS (
    SELECT station_code, day, max(total) AS rain_mm
    FROM (
        SELECT station_code, day, sensor, unit, sum(base_value) AS total
        FROM sound
        WHERE quantity = 'precipitation'
        GROUP BY ALL
    )
    GROUP BY ALL
),
sunlit AS (
    SELECT *, radians(latitude) AS phi, 2 * pi() * dayofyear(day) / 365 AS season,
           0.409 * sin(season - 1.39) AS declination,
           acos(greatest(-1, least(1, -tan(phi) * tan(declination)))) AS sunset,
           24 * 60 / pi() * 0.082 * (1 + 0.033 * cos(season))
               * (sunset * sin(phi) * sin(declination) + cos(phi) * cos(declination) * sin(sunset))
               AS radiation
    FROM warmth JOIN positions USING (station_code)
)
SELECT station_code, day, min_temperature, max_temperature, rain_mm,
       0.0023 * greatest((min_temperature + max_temperature) / 2 + 17.8, 0)
           * sqrt(max_temperature - min_temperature) * 0.408 * radiation AS evapotranspiration_mm,
       rain_mm - evapotranspiration_mm AS balance_mm
FROM sunlit LEFT JOIN rain USING (station_code, day)
