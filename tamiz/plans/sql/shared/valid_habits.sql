SELECT *
FROM (SELECT * FROM (SELECT DISTINCT * FROM generales) QUALIFY count(*) OVER (PARTITION BY paciente_id) = 1)
WHERE fumador IN (0, 1) AND alcohol IN (0, 1) AND vive IN (0, 1) AND actividad_fisica IN ('Baja', 'Moderada', 'Alta')
