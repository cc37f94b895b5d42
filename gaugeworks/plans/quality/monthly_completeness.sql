WITH united AS (
    SELECT DISTINCT code AS station_code, sensor_code, observed_at
    FROM points JOIN united_codes USING (station_code)
),
network_eras AS (
    SELECT station_code, sensor_code, observed_at,
           count(*) OVER in_era AS n, count(DISTINCT observed_at::DATE) OVER in_era AS n_days
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (
                   ORDER BY observed_at) AS era
        FROM (
            SELECT *, observed_at - lag(observed_at) OVER (
                       ORDER BY observed_at
                   ) > INTERVAL 365 DAY AS opens
            FROM united
        )
    )
    WINDOW in_era AS (PARTITION BY era)
),
network_points AS (
    SELECT station_code, sensor_code, observed_at
    FROM network_eras
    WINDOW whole AS ()
    QUALIFY n = max(n) OVER whole OR (20 * n >= count(*) OVER whole AND n_days >= 7)
),
series_eras AS (
    SELECT station_code, sensor_code, observed_at,
           count(*) OVER in_era AS n, count(DISTINCT observed_at::DATE) OVER in_era AS n_days
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (
                   PARTITION BY station_code, sensor_code ORDER BY observed_at) AS era
        FROM (
            SELECT *, observed_at - lag(observed_at) OVER (
                       PARTITION BY station_code, sensor_code ORDER BY observed_at
                   ) > INTERVAL 365 DAY AS opens
            FROM network_points
        )
    )
    WINDOW in_era AS (PARTITION BY station_code, sensor_code, era)
),
series_points AS (
    SELECT station_code, sensor_code, observed_at
    FROM series_eras
    WINDOW whole AS (PARTITION BY station_code, sensor_code)
    QUALIFY n = max(n) OVER whole OR (20 * n >= count(*) OVER whole AND n_days >= 7)
),
steps AS (
    SELECT station_code, sensor_code, step_seconds
    FROM (
        SELECT *, date_diff('second', observed_at, lead(observed_at) OVER (
                   PARTITION BY station_code, sensor_code ORDER BY observed_at)) AS step_seconds
        FROM series_points
    )
    WHERE step_seconds IS NOT NULL
    GROUP BY station_code, sensor_code, step_seconds
    QUALIFY row_number() OVER (
        PARTITION BY station_code, sensor_code ORDER BY count(*) DESC, step_seconds) = 1
),
lives AS (
    SELECT station_code, sensor_code, min(observed_at) AS first_seen, max(observed_at) AS last_seen
    FROM series_points
    GROUP BY ALL
),
slotted AS (
    SELECT *, date_trunc('month', observed_at)::TIMESTAMP AS month_start,
           floor(epoch(observed_at) / step_seconds) AS slot,
           floor(epoch(greatest(first_seen, month_start)) / step_seconds) AS first_slot,
           floor(least(epoch(last_seen), epoch(month_start + INTERVAL 1 MONTH) - 1) / step_seconds)
               AS last_slot
    FROM series_points
    JOIN steps USING (station_code, sensor_code)
    JOIN lives USING (station_code, sensor_code)
)
SELECT station_code, sensor_code, year(month_start)::INT AS year, month(month_start)::INT AS month,
       step_seconds, max(last_slot - first_slot + 1)::BIGINT AS n_expected,
       count(DISTINCT slot) AS n_filled, 100 * n_filled / n_expected AS pct_complete
FROM slotted
GROUP BY station_code, sensor_code, month_start, step_seconds
