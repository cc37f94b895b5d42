SELECT year, month, department, quantity, base_unit,
       avg(base_value) FILTER (is_plausible) AS avg_value,
       min(base_value) FILTER (is_plausible) AS min_value,
       max(base_value) FILTER (is_plausible) AS max_value,
       count(*) FILTER (is_plausible) AS n,
       count(*) FILTER (NOT is_plausible) AS n_excluded
FROM converted
GROUP BY ALL
