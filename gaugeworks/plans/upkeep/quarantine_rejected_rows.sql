SELECT *,
       CASE WHEN observed_value IS NULL THEN 'missing_value'
            WHEN TRY_CAST(replace(observed_value, ',', '') AS DOUBLE) IS NULL THEN 'bad_value'
            WHEN isnan(TRY_CAST(replace(observed_value, ',', '') AS DOUBLE)) THEN 'nan_value'
            WHEN observed_at IS NULL THEN 'missing_time'
            WHEN NOT regexp_full_match(observed_at, '\d{4} \w{3} \d\d \d\d:\d\d:\d\d \w\w')
                 OR try_strptime(observed_at, '%Y %b %d %I:%M:%S %p') IS NULL THEN 'bad_time'
       END AS reason
FROM observations
WHERE reason IS NOT NULL
