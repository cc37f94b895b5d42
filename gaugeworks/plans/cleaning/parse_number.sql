SELECT station_code, sensor_code, observed_at,
       TRY_CAST(replace(observed_value, ',', '') AS DOUBLE) AS value,
       * EXCLUDE (station_code, sensor_code, observed_at, observed_value)
FROM observations
