WITH winners AS (
    SELECT * FROM valid_revisions
    QUALIFY row_number() OVER (
        PARTITION BY station_code, sensor_code, observed_at
        ORDER BY revised_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT observed_at, sensor, value
    FROM clean ANTI JOIN winners USING (station_code, sensor_code, observed_at)
    UNION ALL
    SELECT observed_at, sensor, value FROM winners
)
SELECT year(observed_at)::INT AS year, month(observed_at)::INT AS month,
       day(observed_at)::INT AS day, sensor, avg(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, stddev_samp(value) AS stddev_value, count(*) AS n,
       observed_at::DATE IN (SELECT observed_at::DATE FROM winners) AS refreshed
FROM revised
GROUP BY ALL
