-- uses: raw_cells, dictionary
SELECT
    coleccion, variable,
    count(valid) FILTER (cell IS NULL) AS n_null,
    count(cell) FILTER (NOT valid) AS n_invalid,
    count(*) FILTER (valid) AS n_valid,
    count(DISTINCT coalesce((number + 0.0)::VARCHAR, cell)) FILTER (valid) AS n_distinct,
    min(number) FILTER (valid) AS minimum,
    max(number) FILTER (valid) AS maximum,
    avg(number) FILTER (valid) AS mean
FROM dictionary LEFT JOIN raw_cells USING (coleccion, variable)
GROUP BY ALL
