SELECT *, sum(total_mm) OVER (
           PARTITION BY station_code, sensor_code, year(day), month(day) ORDER BY day
       ) AS month_to_date_mm
FROM gauge_days
