-- uses: file_lines, file_headers, dictionary
WITH record_cells AS (
    SELECT
        *,
        len(fields) = len(header) AS well_formed,
        nullif(nullif(nullif(fields[list_position(header, variable)], ''), 'NA'), 'NaN') AS cell
    FROM file_lines JOIN file_headers USING (file_id) JOIN dictionary USING (coleccion)
    WHERE line > 1
)
SELECT
    file_id, coleccion, exported_at, line, list(cell ORDER BY position) AS c,
    CASE
        WHEN well_formed IS NOT TRUE THEN 'malformed'
        WHEN bool_and(cell IS NOT NULL AND CASE kind
            WHEN 'double' THEN regexp_full_match(cell, ' *-?[0-9]+(\.[0-9]+)? *') AND isfinite(try_cast(cell AS DOUBLE))
            WHEN 'int' THEN regexp_full_match(cell, ' *-?[0-9]{1,9} *')
            WHEN 'flag' THEN regexp_full_match(cell, ' *-?[0-9]{1,9} *') AND try_cast(cell AS INT) IN (0, 1)
            WHEN 'cost' THEN regexp_full_match(cell, ' *-?[0-9]+([,.][0-9]+)? *')
            WHEN 'ordinal' THEN list_contains(levels, cell)
            ELSE true
        END) THEN 'good'
        ELSE 'invalid'
    END AS status
FROM record_cells
GROUP BY file_id, coleccion, exported_at, line, well_formed
