WITH instants AS (
    SELECT if(station_code <> '' AND ltrim(station_code, '0') = '', '0', ltrim(station_code, '0'))
               AS code,
           sensor, unit, observed_at, quantity, min_valid, max_valid, max_step,
           max(base_value) AS base_value, count(DISTINCT base_value) AS n_values
    FROM converted
    WHERE station_code IS NOT NULL
    GROUP BY ALL
),
eras AS (
    SELECT *, count(*) FILTER (opens) OVER (
               PARTITION BY code, sensor, unit ORDER BY observed_at) AS era
    FROM (
        SELECT *, observed_at - lag(observed_at) OVER (
                   PARTITION BY code, sensor, unit ORDER BY observed_at) > INTERVAL 365 DAY AS opens
        FROM instants
    )
),
screened AS (
    SELECT *, CASE WHEN quantity IS NULL THEN 'unchecked'
                   WHEN 20 * count(*) OVER (PARTITION BY code, sensor, unit, era)
                        < count(*) OVER (PARTITION BY code, sensor, unit) THEN 'clock'
                   WHEN base_value NOT BETWEEN min_valid AND max_valid THEN 'range'
                   WHEN n_values > 1 THEN 'conflict' END AS early_flag
    FROM eras
),
compared AS (
    SELECT *, round(base_value - lag(base_value) OVER in_order, 6) AS from_previous,
           round(base_value - lead(base_value) OVER in_order, 6) AS from_next,
           observed_at - lag(observed_at) OVER in_order <= INTERVAL 2 HOUR AND
               lead(observed_at) OVER in_order - observed_at <= INTERVAL 2 HOUR AS is_enclosed,
           row_number() OVER in_order - row_number() OVER (
               PARTITION BY code, sensor, unit, early_flag, base_value ORDER BY observed_at) AS run
    FROM screened
    WINDOW in_order AS (PARTITION BY code, sensor, unit, early_flag ORDER BY observed_at)
)
SELECT code AS station_code, sensor, unit, observed_at, base_value,
       CASE WHEN early_flag IS NOT NULL THEN early_flag
            WHEN is_enclosed AND (least(from_previous, from_next) > max_step
                 OR greatest(from_previous, from_next) < -max_step) THEN 'spike'
            WHEN base_value <> 0 AND count(*) OVER in_run >= 6 AND max(observed_at) OVER in_run
                 - min(observed_at) OVER in_run >= INTERVAL 6 HOUR THEN 'stuck'
            ELSE 'good' END AS flag
FROM compared
WINDOW in_run AS (PARTITION BY code, sensor, unit, early_flag, base_value, run)
