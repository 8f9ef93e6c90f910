-- uses: raw_rows, dictionary
SELECT cells[1] AS paciente_id, variable, cells[position] AS level, (list_position(levels, level) - 1)::INT AS code
FROM raw_rows JOIN dictionary USING (coleccion)
WHERE kind = 'ordinal'
