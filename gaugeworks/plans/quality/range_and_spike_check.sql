SELECT station_code, sensor, unit, observed_at, base_value, fault
FROM checked
WHERE fault IS NOT NULL
