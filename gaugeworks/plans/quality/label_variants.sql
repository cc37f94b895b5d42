WITH spellings AS (
    SELECT field, label, count(*) AS n
    FROM observations
    UNPIVOT (label FOR field IN (sensor, unit, department, municipality, station_name))
    GROUP BY ALL
)
SELECT field, label,
       trim(regexp_replace(upper(strip_accents(label)), '[[:space:]]+', ' ', 'g'), ' ') AS folded,
       first(label) OVER (PARTITION BY field, folded ORDER BY n DESC, label) AS canonical, n
FROM spellings
