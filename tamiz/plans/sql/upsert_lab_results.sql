-- uses: valid_labs, delivered_labs
SELECT *, NULL::BIGINT AS file_id, 'kept' AS action FROM valid_labs ANTI JOIN delivered_labs USING (paciente_id)
UNION ALL
SELECT
    delivered_labs.*, file_id,
    CASE WHEN paciente_id IN (SELECT paciente_id FROM valid_labs) THEN 'updated' ELSE 'inserted' END
FROM delivered_labs JOIN last_records USING (paciente_id)
WHERE coleccion = 'bioquimicos'
