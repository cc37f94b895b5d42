WITH archived AS (
    SELECT DISTINCT regexp_replace(station_code, '^0+(.)', '\1') AS station,
           regexp_replace(sensor_code, '^0+(.)', '\1') AS channel, observed_at, value, true AS held
    FROM valid
    WHERE station_code IS NOT NULL AND sensor_code IS NOT NULL
),
delivered AS (
    SELECT regexp_replace(station_code, '^0+(.)', '\1') AS station,
           regexp_replace(sensor_code, '^0+(.)', '\1') AS channel, observed_at, value,
           count(*) AS copies
    FROM live
    WHERE station_code IS NOT NULL AND sensor_code IS NOT NULL
    GROUP BY ALL
)
SELECT station AS station_code, observed_at::DATE AS day,
       count(*) FILTER (held AND copies > 0) AS n_both,
       count(*) FILTER (copies IS NULL) AS n_archive_only,
       count(*) FILTER (held IS NULL) AS n_topic_only,
       coalesce(sum(copies - 1), 0)::BIGINT AS n_topic_repeats
FROM archived FULL JOIN delivered USING (station, channel, observed_at, value)
GROUP BY ALL
