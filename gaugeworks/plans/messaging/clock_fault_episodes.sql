WITH faulty AS (
    SELECT station_code, received_at,
           (epoch_us(observed_at) - epoch_us(received_at)) / 1e6 AS seconds,
           CASE WHEN seconds > 600 THEN 'ahead' WHEN seconds < -365 * 86400 THEN 'reset' END AS fault
    FROM all_live
    WHERE station_code IS NOT NULL AND fault IS NOT NULL
),
marked AS (
    SELECT *, received_at - lag(received_at) OVER (
               PARTITION BY station_code, fault ORDER BY received_at) > INTERVAL 48 HOUR AS opens
    FROM faulty
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
               PARTITION BY station_code, fault ORDER BY received_at) AS episode
    FROM marked
)
SELECT station_code, fault, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(*) AS n,
       min(seconds) AS min_offset_seconds, max(seconds) AS max_offset_seconds
FROM numbered
GROUP BY station_code, fault, episode
