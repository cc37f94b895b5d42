SELECT sensor, count(*) AS n
FROM clean
GROUP BY ALL
ORDER BY n DESC, sensor NULLS FIRST
LIMIT 10
