SELECT *
FROM (SELECT * FROM (SELECT DISTINCT * FROM bioquimicos) QUALIFY count(*) OVER (PARTITION BY paciente_id) = 1)
WHERE paciente_id IS NOT NULL AND isfinite(COLUMNS(* EXCLUDE (paciente_id)))
