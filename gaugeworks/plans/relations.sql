-- Relations shared by the DuckDB statements that say what each job returns.
WITH RECURSIVE
parsed AS (
    SELECT station_code, sensor_code,
           CASE WHEN regexp_full_match(observed_at, '\d{4} \w{3} \d\d \d\d:\d\d:\d\d \w\w')
                THEN try_strptime(observed_at, '%Y %b %d %I:%M:%S %p') END AS observed_at,
           TRY_CAST(replace(observed_value, ',', '') AS DOUBLE) AS value,
           station_name, department, municipality, hydro_zone,
           TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
           sensor, unit, entity
    FROM observations
),
valid AS (SELECT * FROM parsed WHERE observed_at IS NOT NULL AND NOT isnan(value)),
clean AS (SELECT DISTINCT * FROM valid),
dated AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           day(observed_at)::INT AS day, hour(observed_at)::INT AS hour
    FROM clean
),
bands AS (
    SELECT sensor,
           min(value) FILTER (place * 100 >= n) AS p01,
           min(value) FILTER (place * 100 >= n * 99) AS p99
    FROM (
        SELECT sensor, value, row_number() OVER (PARTITION BY sensor ORDER BY value) AS place,
               count(*) OVER (PARTITION BY sensor) AS n
        FROM clean
    )
    GROUP BY sensor
),
flagged AS (
    SELECT *, coalesce(value < p01 OR value > p99, false)::INT AS is_outlier
    FROM dated LEFT JOIN bands USING (sensor)
),
converted AS (
    SELECT *, round(value * unit_factor + unit_shift, 6) AS base_value,
           coalesce(base_value BETWEEN min_valid AND max_valid, false) AS is_plausible
    FROM dated LEFT JOIN sensor_specs USING (sensor, unit)
),
largest_base_values AS (
    SELECT station_code, sensor, unit, quantity, observed_at, max_step,
           max(base_value) AS base_value,
           max(base_value) BETWEEN min(min_valid) AND max(max_valid) AS in_range
    FROM converted
    WHERE station_code IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
),
checked AS (
    SELECT *, CASE WHEN NOT in_range THEN 'range'
                   WHEN is_enclosed AND (least(from_previous, from_next) > max_step
                       OR greatest(from_previous, from_next) < -max_step) THEN 'spike' END AS fault
    FROM (
        SELECT *, round(base_value - lag(base_value) OVER in_order, 6) AS from_previous,
               round(base_value - lead(base_value) OVER in_order, 6) AS from_next,
               observed_at - lag(observed_at) OVER in_order <= INTERVAL 2 HOUR AND
                   lead(observed_at) OVER in_order - observed_at <= INTERVAL 2 HOUR AS is_enclosed
        FROM largest_base_values
        WINDOW in_order AS (PARTITION BY station_code, sensor, unit, in_range ORDER BY observed_at)
    )
),
points AS (
    SELECT station_code, sensor_code, observed_at, max(value) AS value
    FROM valid
    WHERE station_code IS NOT NULL AND sensor_code IS NOT NULL AND isfinite(value)
    GROUP BY ALL
),
intervals AS (
    SELECT station_code, sensor_code, observed_at AS gap_start,
           lead(observed_at) OVER (
               PARTITION BY station_code, sensor_code ORDER BY observed_at) AS gap_end,
           date_diff('second', gap_start, gap_end) AS seconds
    FROM points
),
usual_steps AS (
    SELECT station_code, sensor_code, seconds AS step_seconds
    FROM intervals
    WHERE seconds IS NOT NULL
    GROUP BY station_code, sensor_code, seconds
    QUALIFY row_number() OVER (
        PARTITION BY station_code, sensor_code ORDER BY count(*) DESC, seconds) = 1
),
rain_points AS (
    SELECT station_code, sensor_code, observed_at, max(value) AS value
    FROM valid
    WHERE station_code IS NOT NULL AND sensor_code IS NOT NULL AND isfinite(value)
      AND value >= 0 AND contains(sensor, 'PRECIPITACI')
    GROUP BY ALL
),
gauge_days AS (
    SELECT station_code, sensor_code, observed_at::DATE AS day,
           sum(value) AS total_mm, max(value) AS max_mm, count(*) AS n
    FROM rain_points
    GROUP BY ALL
),
station_days AS (SELECT station_code, day, max(total_mm) AS mm FROM gauge_days GROUP BY ALL),
located AS (
    SELECT * FROM clean
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND (latitude <> 0 OR longitude <> 0)
),
positions AS (
    SELECT station_code, latitude, longitude
    FROM located
    WHERE station_code IS NOT NULL
    GROUP BY station_code, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY station_code ORDER BY count(*) DESC, latitude, longitude) = 1
),
usual_sites AS (
    SELECT ltrim(station_code, '0') AS number, station_name, latitude, longitude
    FROM valid
    WHERE station_name IS NOT NULL AND latitude BETWEEN -90 AND 90
      AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
    GROUP BY number, station_name, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY number ORDER BY count(*) DESC, station_name, latitude, longitude) = 1
),
united_codes AS (
    SELECT station_code, min(station_code) OVER (PARTITION BY station_name, latitude, longitude,
               if(station_name IS NULL, ltrim(station_code, '0'), NULL)) AS code
    FROM (SELECT DISTINCT station_code FROM valid WHERE station_code IS NOT NULL)
    LEFT JOIN usual_sites ON number = ltrim(station_code, '0')
),
node_distances AS (
    SELECT station_code, grid_row::INT AS grid_row, grid_col::INT AS grid_col,
           2 * 6371 * asin(sqrt(least(1, sin(radians(grid_row / 4 - latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(grid_row / 4))
               * sin(radians(grid_col / 4 - longitude) / 2) ** 2))) AS km
    FROM (
        SELECT *, unnest(range(-720, 720)) AS grid_col
        FROM positions JOIN range(-360, 361) AS grid(grid_row) ON abs(grid_row / 4 - latitude) < 1
    )
),
valid_revisions AS (
    SELECT * FROM (
        SELECT revision_id, revised_at, station_code, sensor_code, sensor,
               CASE WHEN regexp_full_match(observed_at, '\d{4} \w{3} \d\d \d\d:\d\d:\d\d \w\w')
                    THEN try_strptime(observed_at, '%Y %b %d %I:%M:%S %p') END AS observed_at,
               TRY_CAST(replace(observed_value, ',', '') AS DOUBLE) AS value
        FROM observation_revisions
    )
    WHERE station_code IS NOT NULL AND sensor_code IS NOT NULL
      AND observed_at IS NOT NULL AND NOT isnan(value)
),
split_lines AS (
    SELECT file_id, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM export_lines
    WHERE trim(line_text) <> ''
),
exported AS (
    SELECT file_id,
           d.fields[list_position(h.fields, 'CodigoEstacion')] AS station_code,
           d.fields[list_position(h.fields, 'CodigoSensor')] AS sensor_code,
           d.fields[list_position(h.fields, 'FechaObservacion')] AS observed_at,
           d.fields[list_position(h.fields, 'ValorObservado')] AS observed_value,
           d.fields[list_position(h.fields, 'NombreEstacion')] AS station_name,
           d.fields[list_position(h.fields, 'Departamento')] AS department,
           d.fields[list_position(h.fields, 'Municipio')] AS municipality,
           d.fields[list_position(h.fields, 'ZonaHidrografica')] AS hydro_zone,
           d.fields[list_position(h.fields, 'Latitud')] AS latitude,
           d.fields[list_position(h.fields, 'Longitud')] AS longitude,
           d.fields[list_position(h.fields, 'DescripcionSensor')] AS sensor,
           d.fields[list_position(h.fields, 'UnidadMedida')] AS unit,
           d.fields[list_position(h.fields, 'Entidad')] AS entity
    FROM split_lines d JOIN split_lines h USING (file_id)
    WHERE h.is_header AND NOT d.is_header
),
valid_exported AS (
    SELECT * FROM (
        SELECT station_code, sensor_code,
               CASE WHEN regexp_full_match(observed_at, '\d{4} \w{3} \d\d \d\d:\d\d:\d\d \w\w')
                    THEN try_strptime(observed_at, '%Y %b %d %I:%M:%S %p') END AS observed_at,
               TRY_CAST(replace(observed_value, ',', '') AS DOUBLE) AS value,
               station_name, department, municipality, hydro_zone,
               TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
               sensor, unit, entity, file_id
        FROM exported
    )
    WHERE observed_at IS NOT NULL AND NOT isnan(value)
),
all_bodies AS (
    SELECT *, CASE WHEN try(json_type(decode(payload))) = 'OBJECT' THEN decode(payload) END AS body
    FROM (
        SELECT *, false AS from_logger FROM topic_messages
        UNION ALL BY NAME
        SELECT *, true AS from_logger FROM logger_messages
    )
),
all_decoded AS (
    SELECT from_logger, topic_partition, topic_offset, received_at,
           body ->> 'CodigoEstacion' AS station_code,
           body ->> 'CodigoSensor' AS sensor_code,
           body ->> 'FechaObservacion' AS observed_at,
           CASE WHEN json_type(body, '$.ValorObservado') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> 'ValorObservado' AS DOUBLE) END AS value,
           body ->> 'NombreEstacion' AS station_name,
           body ->> 'Departamento' AS department,
           body ->> 'Municipio' AS municipality,
           body ->> 'ZonaHidrografica' AS hydro_zone,
           body ->> 'Latitud' AS latitude,
           body ->> 'Longitud' AS longitude,
           body ->> 'DescripcionSensor' AS sensor,
           body ->> 'UnidadMedida' AS unit,
           body ->> 'Entidad' AS entity
    FROM all_bodies
),
all_live AS (
    SELECT * FROM (
        SELECT * REPLACE (
            CASE WHEN regexp_full_match(observed_at, '\d{4} \w{3} \d\d \d\d:\d\d:\d\d \w\w')
                 THEN try_strptime(observed_at, '%Y %b %d %I:%M:%S %p') END AS observed_at)
        FROM all_decoded
    )
    WHERE observed_at IS NOT NULL AND NOT isnan(value)
),
bodies AS (SELECT * EXCLUDE (from_logger) FROM all_bodies WHERE NOT from_logger),
decoded AS (SELECT * EXCLUDE (from_logger) FROM all_decoded WHERE NOT from_logger),
live AS (SELECT * EXCLUDE (from_logger) FROM all_live WHERE NOT from_logger),
respelt_times AS (
    SELECT *, try_strptime(english, ['%Y %b %d %I:%M:%S %p', '%Y-%m-%dt%H:%M:%S']) AS meant
    FROM (
        SELECT written, trim(written) AS trimmed,
               replace(replace(replace(replace(lower(trimmed), 'ene', 'jan'), 'abr', 'apr'),
                   'ago', 'aug'), 'dic', 'dec') AS english,
               CASE WHEN regexp_full_match(english, '\d{4}-\d\d-\d\dt\d\d:\d\d:\d\d') THEN 'iso'
                    WHEN length(english) < 23 THEN 'single_digits'
                    WHEN english <> lower(trimmed) THEN 'spanish_month'
                    WHEN trimmed <> written THEN 'padding' END AS repair
        FROM (SELECT observed_at AS written FROM observations UNION SELECT observed_at FROM decoded)
    )
    WHERE repair = 'iso' OR regexp_full_match(english, '\d{4} \w{3} \d\d? \d\d?:\d\d:\d\d \w\w')
),
live_rain AS (
    SELECT *, date_trunc('hour', observed_at) AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end
    FROM live
    WHERE contains(sensor, 'PRECIPITACI')
),
live_wet AS (
    SELECT DISTINCT station_code, sensor_code, observed_at, value
    FROM live_rain
    WHERE station_code IS NOT NULL AND sensor_code IS NOT NULL AND isfinite(value) AND value > 0
)
