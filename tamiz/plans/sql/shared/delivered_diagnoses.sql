-- uses: last_records
SELECT
    paciente_id, c[2]::INT AS diabetes, c[3]::INT AS hipertension, c[4]::INT AS obesidad, c[5]::INT AS cancer,
    c[6]::INT AS enfermedad_cardiaca, c[7]::INT AS asma, c[8]::INT AS epoc
FROM last_records
WHERE coleccion = 'clinicos'
