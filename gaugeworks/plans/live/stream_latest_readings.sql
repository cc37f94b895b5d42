SELECT station_code, sensor_code, observed_at, value, sensor, unit, department, received_at
FROM live
WHERE station_code IS NOT NULL AND sensor_code IS NOT NULL
  AND observed_at <= received_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY station_code, sensor_code
    ORDER BY observed_at DESC, received_at DESC, topic_partition DESC, topic_offset DESC) = 1
