WITH split AS (
    SELECT *, split_part(trim(observed_value), ',', 1) AS whole,
           split_part(trim(observed_value), ',', 2) AS fraction
    FROM observations JOIN respelt_times ON written = observed_at
    WHERE regexp_full_match(trim(observed_value), '[+-]?\d+,\d+')
      AND repair IS NULL AND meant IS NOT NULL
)
SELECT entity, sensor, unit, count(*) AS n, count(DISTINCT station_code) AS n_stations,
       avg((whole || fraction)::DOUBLE) AS avg_as_read,
       avg((whole || '.' || fraction)::DOUBLE) AS avg_as_meant
FROM split
WHERE length(fraction) <> 3 OR whole IN ('0', '+0', '-0')
GROUP BY ALL
