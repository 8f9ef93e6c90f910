-- uses: last_records
SELECT paciente_id, c[2]::INT AS fumador, c[3]::INT AS alcohol, c[4] AS actividad_fisica, c[5]::INT AS vive
FROM last_records
WHERE coleccion = 'generales'
