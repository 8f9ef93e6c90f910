-- uses: file_lines, file_headers
WITH texts AS (
    SELECT file_id, line, generate_subscripts(header, 1)::INT AS ordinal, unnest(header) AS name, unnest(fields) AS text
    FROM file_lines JOIN file_headers USING (file_id)
    WHERE len(fields) = len(header)
)
SELECT
    file_id, ordinal, name,
    CASE
        WHEN NOT bool_or(filled) THEN 'empty'
        WHEN bool_and(regexp_full_match(text, ' *-?[0-9]{1,9} *')) FILTER (filled) THEN 'int'
        WHEN bool_and(regexp_full_match(text, ' *-?[0-9]+(\.[0-9]+)? *')) FILTER (filled) THEN 'double'
        ELSE 'string'
    END AS inferred,
    count(*) FILTER (filled) AS n_filled,
    count(*) FILTER (line > 1 AND NOT filled) AS n_null
FROM (SELECT *, line > 1 AND text NOT IN ('', 'NA', 'NaN') AS filled FROM texts)
GROUP BY file_id, ordinal, name
