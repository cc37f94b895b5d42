WITH header AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name
    FROM split_lines
    WHERE is_header
),
cells AS (
    SELECT h.*, d.fields[h.position] AS text, d.file_id IS NOT NULL AS is_line
    FROM header h LEFT JOIN split_lines d ON d.file_id = h.file_id AND NOT d.is_header
)
SELECT file_id, position, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(text, ' *[+-]?\d+ *'))
                 AND count(TRY_CAST(text AS INT)) = count(text) THEN 'int'
            WHEN bool_and(regexp_full_match(text, ' *[+-]?\d+ *'))
                 AND count(TRY_CAST(text AS BIGINT)) = count(text) THEN 'bigint'
            WHEN count(TRY_CAST(text AS DOUBLE)) = count(text) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(text) AS n_filled,
       count(*) FILTER (is_line AND text IS NULL) AS n_missing,
       count(*) FILTER (regexp_full_match(text, '0\d+')) AS n_leading_zero
FROM cells
GROUP BY file_id, position, column_name
