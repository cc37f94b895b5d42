SELECT sensor, unit, count(*) AS n
FROM clean
GROUP BY ALL
ORDER BY n DESC, sensor NULLS FIRST, unit NULLS FIRST
LIMIT 10
