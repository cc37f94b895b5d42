SELECT year, month, day, sensor, avg(kept) AS avg_value, min(kept) AS min_value,
       max(kept) AS max_value, stddev_samp(kept) AS stddev_value, count(kept) AS n,
       sum(is_outlier)::BIGINT AS n_outliers
FROM (SELECT *, CASE WHEN is_outlier = 0 THEN value END AS kept FROM flagged)
GROUP BY ALL
