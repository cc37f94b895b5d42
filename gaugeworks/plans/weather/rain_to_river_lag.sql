WITH hours AS (
    SELECT station_code, date_trunc('hour', observed_at) AS hour_start,
           round(avg(base_value) FILTER (quantity = 'precipitation'), 6) AS rain,
           avg(base_value) FILTER (quantity = 'river_level') AS level
    FROM converted
    WHERE is_plausible
    GROUP BY ALL
),
rises AS (
    SELECT a.station_code, a.hour_start, round(a.level - b.level, 6) AS rise,
           unnest(range(13))::INT AS lag_hours
    FROM hours a JOIN hours b
        ON a.station_code = b.station_code AND a.hour_start = b.hour_start + INTERVAL 1 HOUR
)
SELECT r.station_code, lag_hours, count(*) AS n_pairs,
       CASE WHEN count(DISTINCT rain) > 1 AND count(DISTINCT rise) > 1
            THEN corr(rain, rise) END AS correlation
FROM rises r JOIN hours h
    ON r.station_code = h.station_code AND r.hour_start - to_hours(lag_hours) = h.hour_start
WHERE rain IS NOT NULL AND rise IS NOT NULL
GROUP BY r.station_code, lag_hours
HAVING n_pairs >= 24
