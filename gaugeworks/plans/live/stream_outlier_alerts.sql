SELECT topic_partition, topic_offset, station_code, sensor, observed_at, value, p01, p99,
       if(value < p01, 'low', 'high') AS side
FROM live JOIN bands USING (sensor)
WHERE value < p01 OR value > p99
