WITH gauges AS (
    SELECT DISTINCT station_code, sensor_code, radians(latitude) AS lat, radians(longitude) AS lon
    FROM gauge_days JOIN positions USING (station_code)
),
neighbours AS (
    SELECT a.station_code, a.sensor_code,
           b.station_code AS near_station, b.sensor_code AS near_sensor,
           round(2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
               + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))), 6) AS km
    FROM gauges a JOIN gauges b ON a.station_code <> b.station_code
    WHERE km <= 100
    QUALIFY row_number() OVER (
        PARTITION BY a.station_code, a.sensor_code ORDER BY km, near_station, near_sensor) <= 5
)
SELECT own.station_code, own.sensor_code, own.day, own.total_mm,
       count(near.total_mm)::INT AS n_neighbours, median(near.total_mm) AS neighbour_median_mm,
       n_neighbours >= 3 AND round(abs(own.total_mm - neighbour_median_mm), 6) > 20 AS suspect
FROM gauge_days own
JOIN gauges USING (station_code, sensor_code)
LEFT JOIN neighbours USING (station_code, sensor_code)
LEFT JOIN gauge_days near
    ON near.station_code = near_station AND near.sensor_code = near_sensor AND near.day = own.day
GROUP BY own.station_code, own.sensor_code, own.day, own.total_mm
