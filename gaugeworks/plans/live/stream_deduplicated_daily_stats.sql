SELECT year(observed_at)::INT AS year, month(observed_at)::INT AS month,
       day(observed_at)::INT AS day, sensor, avg(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, stddev_samp(value) AS stddev_value, count(*) AS n
FROM (
    SELECT DISTINCT * EXCLUDE (topic_partition, topic_offset, received_at) REPLACE (
        TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude)
    FROM live
)
GROUP BY ALL
