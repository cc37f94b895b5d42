SELECT station_code, received_at AS last_heard_at,
       lead(received_at) OVER (PARTITION BY station_code ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT station_code, received_at FROM live WHERE station_code IS NOT NULL)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) - received_at > INTERVAL 3 HOUR
