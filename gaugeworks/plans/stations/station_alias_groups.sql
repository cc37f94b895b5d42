WITH RECURSIVE
codes AS (SELECT DISTINCT station_code FROM clean WHERE station_code IS NOT NULL),
sites AS (SELECT DISTINCT station_code, station_name, latitude, longitude FROM located),
links AS (
    SELECT a.station_code AS code, b.station_code AS other
    FROM codes a JOIN codes b ON ltrim(a.station_code, '0') = ltrim(b.station_code, '0')
    UNION
    SELECT a.station_code, b.station_code
    FROM sites a JOIN sites b USING (station_name, latitude, longitude)
    WHERE a.station_code <> b.station_code
),
reached AS (
    SELECT station_code, station_code AS code FROM codes
    UNION
    SELECT station_code, other FROM reached JOIN links USING (code)
)
SELECT station_code, min(code) AS group_code, count(*) AS group_size
FROM reached
GROUP BY ALL
