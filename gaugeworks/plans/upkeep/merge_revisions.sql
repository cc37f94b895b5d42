WITH winners AS (
    SELECT * FROM valid_revisions
    WHERE isfinite(value)
    QUALIFY row_number() OVER (
        PARTITION BY station_code, sensor_code, observed_at
        ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT station_code, sensor_code, observed_at, coalesce(w.value, p.value) AS value,
       p.value AS archive_value, revision_id,
       CASE WHEN revision_id IS NULL THEN 'kept'
            WHEN p.value IS NULL THEN 'inserted'
            WHEN p.value = w.value THEN 'confirmed'
            ELSE 'updated' END AS status
FROM points p FULL JOIN winners w USING (station_code, sensor_code, observed_at)
