SELECT station_code, sensor_code, gap_start, gap_end, step_seconds,
       (seconds - 1) // step_seconds AS n_missing
FROM intervals JOIN usual_steps USING (station_code, sensor_code)
WHERE seconds > 3 * step_seconds
