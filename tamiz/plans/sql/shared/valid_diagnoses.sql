SELECT *
FROM (SELECT * FROM (SELECT DISTINCT * FROM clinicos) QUALIFY count(*) OVER (PARTITION BY paciente_id) = 1)
WHERE COLUMNS(* EXCLUDE (paciente_id)) IN (0, 1)
