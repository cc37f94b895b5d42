SELECT day, grid_row, grid_col, weighted_avg(mm, 1 / greatest(km, 1) ** 2) AS rain_mm,
       count(*) AS n_stations
FROM station_days JOIN node_distances USING (station_code)
WHERE km <= 50
GROUP BY ALL
