WITH marked AS (
    SELECT department, window_end,
           max(observed_at) OVER (
               ORDER BY epoch_us(received_at) // 10000000
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM live_rain
)
SELECT delay_minutes, department, count(*) AS n,
       count(*) FILTER (window_end <= mark - to_minutes(delay_minutes)) AS n_lost,
       100 * n_lost / n AS pct_lost
FROM (SELECT *, unnest([10, 60, 360, 1440]) AS delay_minutes FROM marked)
GROUP BY delay_minutes, department
