-- uses: raw_cells
WITH found AS (
    SELECT
        cells[1] AS paciente_id, coleccion, count(DISTINCT cells) AS n,
        string_agg(variable, ',' ORDER BY position) FILTER (NOT valid) AS bad
    FROM (SELECT DISTINCT * FROM raw_cells)
    WHERE cells[1] IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT paciente_id, unnest((SELECT list(DISTINCT coleccion) FROM dictionary)) AS coleccion
    FROM (SELECT DISTINCT paciente_id FROM found)
)
SELECT
    paciente_id, coleccion,
    CASE WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'conflict' ELSE 'invalid' END AS fault,
    coalesce(n, 0) AS n_rows,
    CASE WHEN n = 1 THEN bad END AS bad_columns
FROM expected LEFT JOIN found USING (paciente_id, coleccion)
WHERE n IS DISTINCT FROM 1 OR bad IS NOT NULL
