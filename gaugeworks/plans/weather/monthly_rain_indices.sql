WITH days AS (
    SELECT station_code, sensor_code, year(day)::INT AS year, month(day)::INT AS month,
           day(day) AS date, round(total_mm, 6) AS mm, mm >= 1 AS wet
    FROM gauge_days
),
numbered AS (
    SELECT *,
           sum(mm) OVER (
               PARTITION BY station_code, sensor_code, year, month ORDER BY date
               RANGE BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five_day_mm,
           date - row_number() OVER (
               PARTITION BY station_code, sensor_code, year, month, wet ORDER BY date) AS spell
    FROM days
)
SELECT station_code, sensor_code, year, month, count(*)::INT AS n_days,
       (count(*) FILTER (wet))::INT AS wet_days, (count(*) FILTER (mm >= 20))::INT AS heavy_days,
       sum(mm) AS total_mm, max(five_day_mm) AS max_5day_mm,
       max(if(wet, 0, spell_days))::INT AS longest_dry_spell,
       max(if(wet, spell_days, 0))::INT AS longest_wet_spell
FROM (
    SELECT *, count(*) OVER (
               PARTITION BY station_code, sensor_code, year, month, wet, spell) AS spell_days
    FROM numbered
)
GROUP BY ALL
