SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
       day(observed_at)::INT AS day, hour(observed_at)::INT AS hour
FROM valid
