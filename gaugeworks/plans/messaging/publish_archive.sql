SELECT station_code, sensor_code, observed_at, nullif(number, 'NaN'::DOUBLE) AS value,
       CASE WHEN number IS NULL THEN replace(observed_value, ',', '') END AS value_text,
       * EXCLUDE (station_code, sensor_code, observed_at, observed_value, number)
FROM (SELECT *, TRY_CAST(replace(observed_value, ',', '') AS DOUBLE) AS number FROM observations)
