SELECT year, month, department, avg(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, count(*) AS n
FROM dated
GROUP BY ALL
