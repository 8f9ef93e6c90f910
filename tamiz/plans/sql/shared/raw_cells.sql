-- uses: raw_rows, dictionary
SELECT
    coleccion, cells, variable, position, cells[position] AS cell,
    CASE WHEN kind NOT IN ('text', 'ordinal') THEN try_cast(replace(cell, ',', '.') AS DOUBLE) END AS number,
    cell IS NOT NULL AND CASE kind
        WHEN 'double' THEN isfinite(number)
        WHEN 'flag' THEN number IN (0, 1)
        WHEN 'ordinal' THEN list_contains(levels, cell)
        WHEN 'cost' THEN regexp_full_match(cell, ' *-?[0-9]+([,.][0-9]+)? *')
        ELSE true
    END AS valid
FROM raw_rows JOIN dictionary USING (coleccion)
