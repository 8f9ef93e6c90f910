-- uses: raw_rows, dictionary
SELECT
    coleccion,
    (SELECT count(*) FROM raw_rows WHERE raw_rows.coleccion = dictionary.coleccion) AS n_rows,
    count(*)::INT AS n_columns,
    string_agg(variable, ', ' ORDER BY position) AS column_names
FROM dictionary
GROUP BY coleccion
