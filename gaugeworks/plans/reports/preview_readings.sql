SELECT observed_at, value, sensor, department, municipality
FROM clean
ORDER BY ALL NULLS FIRST
LIMIT 10
