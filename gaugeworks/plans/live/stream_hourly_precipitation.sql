SELECT window_start, window_end, department, avg(value) AS avg_precipitation, count(*) AS n
FROM live_rain
GROUP BY ALL
