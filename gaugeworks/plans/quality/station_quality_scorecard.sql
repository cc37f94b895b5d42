SELECT station_code, count(*) AS n_raw,
       count(*) FILTER (bad_value) AS n_bad_value,
       count(*) FILTER (NOT bad_value AND NOT is_valid) AS n_bad_time,
       count(*) FILTER (is_valid) - count(DISTINCT reading) FILTER (is_valid) AS n_repeats,
       count(DISTINCT reading) FILTER (is_valid) AS n_clean,
       count(DISTINCT reading) FILTER (is_valid AND usable IS NOT TRUE) AS n_no_position,
       100 * (n_raw - n_clean) / n_raw AS pct_removed
FROM (
    SELECT station_code, parsed AS reading, value IS NULL OR isnan(value) AS bad_value,
           NOT bad_value AND observed_at IS NOT NULL AS is_valid,
           latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
               AND (latitude <> 0 OR longitude <> 0) AS usable
    FROM parsed
)
GROUP BY station_code
