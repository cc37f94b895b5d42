SELECT station_code, sensor_code, observed_at,
       TRY_CAST(replace(observed_value, ',', '') AS DOUBLE) AS value,
       * EXCLUDE (station_code, sensor_code, observed_at, observed_value),
       CASE WHEN value IS NULL THEN replace(observed_value, ',', '') END AS value_text
FROM observations
