-- uses: delivered_records
SELECT c[1] AS paciente_id, *
FROM delivered_records
WHERE status = 'good'
QUALIFY row_number() OVER (PARTITION BY coleccion, c[1] ORDER BY exported_at DESC, file_id DESC, line DESC) = 1
