WITH basins AS (
    SELECT station_code, hydro_zone
    FROM clean
    WHERE hydro_zone IS NOT NULL
    GROUP BY station_code, hydro_zone
    QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY count(*) DESC, hydro_zone) = 1
),
amounts AS (
    SELECT station_code, sensor_code, observed_at, max(base_value) AS mm
    FROM converted
    WHERE is_plausible AND quantity = 'precipitation' AND sensor_code IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT station_code, day, max(mm) AS mm
    FROM (
        SELECT station_code, sensor_code, observed_at::DATE AS day, sum(mm) AS mm
        FROM amounts GROUP BY ALL
    )
    GROUP BY ALL
),
nodes AS (
    SELECT *, (6371 * radians(0.25)) ** 2 * cos(radians(grid_row / 4)) AS km2
    FROM totals JOIN node_distances USING (station_code)
    WHERE km <= 50
    QUALIFY row_number() OVER (
        PARTITION BY day, grid_row, grid_col ORDER BY round(km, 6), station_code) = 1
)
SELECT hydro_zone, day, weighted_avg(mm, km2) AS rain_mm, sum(km2) AS area_km2,
       sum(mm * km2) / 1000 AS volume_hm3, count(DISTINCT station_code) AS n_stations
FROM nodes LEFT JOIN basins USING (station_code)
GROUP BY ALL
