WITH votes AS (
    SELECT station_code, field, label, count(*) AS n
    FROM clean
    UNPIVOT (label FOR field IN (station_name, department, municipality, hydro_zone, entity))
    GROUP BY ALL
),
winners AS (
    SELECT station_code,
           first(label ORDER BY n DESC, label) FILTER (field = 'station_name') AS station_name,
           first(label ORDER BY n DESC, label) FILTER (field = 'department') AS department,
           first(label ORDER BY n DESC, label) FILTER (field = 'municipality') AS municipality,
           first(label ORDER BY n DESC, label) FILTER (field = 'hydro_zone') AS hydro_zone,
           first(label ORDER BY n DESC, label) FILTER (field = 'entity') AS entity
    FROM votes
    GROUP BY ALL
),
extents AS (
    SELECT station_code, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
           count(DISTINCT sensor_code) AS n_sensors, count(*) AS n
    FROM clean
    WHERE station_code IS NOT NULL
    GROUP BY ALL
)
SELECT station_code, station_name, department, municipality, hydro_zone, entity,
       latitude, longitude, first_seen, last_seen, n_sensors, n
FROM extents LEFT JOIN winners USING (station_code) LEFT JOIN positions USING (station_code)
