SELECT year, month, level,
       CASE WHEN level = 'hydro_zone' THEN r.hydro_zone END AS hydro_zone,
       CASE WHEN level IN ('department', 'municipality') THEN r.department END AS department,
       CASE WHEN level = 'municipality' THEN r.municipality END AS municipality,
       avg(value) AS avg_precipitation_mm, max(value) AS max_precipitation_mm, count(*) AS n,
       count(*) FILTER (value > 0) AS n_wet, count(DISTINCT station_code) AS n_stations
FROM (
    SELECT *, unnest(['network', 'hydro_zone', 'department', 'municipality']) AS level
    FROM dated
    WHERE contains(sensor, 'PRECIPITACI')
) AS r
GROUP BY ALL
