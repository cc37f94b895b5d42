WITH RECURSIVE remaining AS (
    SELECT station_code, sensor_code, value, 0 AS passes FROM points
    UNION ALL
    SELECT station_code, sensor_code, value, passes + 1
    FROM remaining
    WHERE passes < 10
    WINDOW series AS (PARTITION BY station_code, sensor_code)
    QUALIFY abs(value - avg(value) OVER series) <= 3 * stddev_pop(value) OVER series + 0.000001
),
summaries AS (
    SELECT station_code, sensor_code, passes, count(*) AS n_kept, avg(value) AS avg_value,
           stddev_pop(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
    FROM remaining
    GROUP BY ALL
)
SELECT station_code, sensor_code, max(n_kept) OVER series AS n, n_kept,
       (count(DISTINCT n_kept) OVER series - 1)::INT AS rounds,
       avg_value, stddev_value, min_value, max_value
FROM summaries
WINDOW series AS (PARTITION BY station_code, sensor_code)
QUALIFY passes = 10
