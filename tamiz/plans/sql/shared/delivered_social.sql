-- uses: last_records
SELECT
    paciente_id, c[2]::INT AS edad, c[3] AS nivel_educativo, c[4] AS nivel_ingresos, c[5] AS zona,
    c[6] AS estado_civil, c[7]::INT AS num_hijos, c[8]::DOUBLE AS distancia_hospital_km
FROM last_records
WHERE coleccion = 'sociodemograficos'
