SELECT * REPLACE (
    CASE WHEN regexp_full_match(observed_at, '\d{4} \w{3} \d\d \d\d:\d\d:\d\d \w\w')
         THEN try_strptime(observed_at, '%Y %b %d %I:%M:%S %p') END AS observed_at)
FROM observations
