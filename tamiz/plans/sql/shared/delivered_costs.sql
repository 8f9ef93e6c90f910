-- uses: last_records
SELECT
    paciente_id, c[2] AS tipo_seguro, replace(c[3], ',', '.')::DOUBLE AS coste_total,
    replace(c[4], ',', '.')::DOUBLE AS coste_farmaco, c[5]::INT AS num_ingresos, c[6]::INT AS dias_hospital
FROM last_records
WHERE coleccion = 'economicos'
