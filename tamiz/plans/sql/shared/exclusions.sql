SELECT *
FROM (VALUES
    ('paciente_id', 'identifier'), ('alcohol', 'constant'), ('coste_total', 'leak'), ('coste_farmaco', 'leak'),
    ('num_ingresos', 'leak'), ('dias_hospital', 'leak'), ('vive', 'leak')
) AS excluded (variable, reason)
