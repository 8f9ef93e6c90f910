-- uses: last_records
SELECT
    paciente_id, c[2]::DOUBLE AS glucosa, c[3]::DOUBLE AS colesterol, c[4]::DOUBLE AS trigliceridos,
    c[5]::DOUBLE AS hemoglobina, c[6]::DOUBLE AS leucocitos, c[7]::DOUBLE AS plaquetas, c[8]::DOUBLE AS creatinina
FROM last_records
WHERE coleccion = 'bioquimicos'
