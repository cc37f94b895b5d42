SELECT sensor, sum(is_outlier)::BIGINT AS n_outliers, count(*) AS n,
       100 * sum(is_outlier) / count(*) AS pct_outliers
FROM flagged
GROUP BY sensor
