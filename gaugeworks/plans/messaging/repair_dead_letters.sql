SELECT d.* EXCLUDE (received_at) REPLACE (meant AS observed_at, number AS value),
       concat_ws(',', CASE WHEN d.value IS NULL THEN 'quoted_number' END, repair) AS repairs
FROM decoded d
JOIN (SELECT *, TRY_CAST(body ->> 'ValorObservado' AS DOUBLE) AS number FROM bodies)
    USING (topic_partition, topic_offset)
JOIN respelt_times ON written = d.observed_at
WHERE meant IS NOT NULL AND NOT isnan(number) AND (d.value IS NULL OR repair IS NOT NULL)
