SELECT *, n_raw - n_clean AS n_removed, 100 * (n_raw - n_clean) / nullif(n_raw, 0) AS pct_removed
FROM (SELECT (SELECT count(*) FROM observations) AS n_raw, count(*) AS n_clean FROM clean)
