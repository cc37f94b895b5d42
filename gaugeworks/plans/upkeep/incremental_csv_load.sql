SELECT * EXCLUDE (file_id), min(file_id) AS file_id
FROM (
    SELECT * FROM valid_exported
    UNION ALL
    SELECT *, NULL FROM clean WHERE observed_at < TIMESTAMP '2026-01-01'
) AS offered
GROUP BY ALL
HAVING count(offered.file_id) = count(*)
