WITH marked AS (
    SELECT *, observed_at - lag(observed_at) OVER (
               PARTITION BY station_code, sensor_code ORDER BY observed_at
           ) > INTERVAL 6 HOUR AS starts_event
    FROM live_wet
),
numbered AS (
    SELECT *, count(*) FILTER (starts_event) OVER (
               PARTITION BY station_code, sensor_code ORDER BY observed_at) AS event
    FROM marked
)
SELECT station_code, sensor_code, min(observed_at) AS event_start, max(observed_at) AS event_end,
       sum(value) AS total_mm, max(value) AS max_mm, count(*) AS n
FROM numbered
GROUP BY station_code, sensor_code, event
