WITH recovered AS (
    SELECT DISTINCT station_code, sensor_code, meant AS observed_at,
           TRY_CAST(replace(observed_value, ',', '') AS DOUBLE) AS value,
           station_name, department, municipality, hydro_zone,
           TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
           sensor, unit, entity, written, repair
    FROM observations o JOIN respelt_times ON written = o.observed_at
    WHERE repair IS NOT NULL AND meant IS NOT NULL
)
SELECT r.*, CASE WHEN count(v.value) = 0 THEN 'new'
                 WHEN bool_and(v.value = r.value) THEN 'known' ELSE 'conflict' END AS status
FROM recovered r LEFT JOIN valid v USING (station_code, sensor_code, observed_at)
WHERE NOT isnan(r.value)
GROUP BY ALL
