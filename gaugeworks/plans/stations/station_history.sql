WITH days AS (
    SELECT station_code, observed_at::DATE AS day, station_name, entity, latitude, longitude
    FROM located
    WHERE station_code IS NOT NULL AND station_name IS NOT NULL AND entity IS NOT NULL
    GROUP BY station_code, day, station_name, entity, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY station_code, day
        ORDER BY count(*) DESC, station_name, entity, latitude, longitude) = 1
),
changes AS (
    SELECT * FROM days
    QUALIFY (station_name, entity, latitude, longitude) IS DISTINCT FROM
        lag((station_name, entity, latitude, longitude))
        OVER (PARTITION BY station_code ORDER BY day)
)
SELECT station_code, (row_number() OVER in_order)::INT AS version, station_name, entity,
       latitude, longitude, day AS valid_from, lead(day) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY station_code ORDER BY day)
