-- Every column of every collection, in table order, with the kind of its cells.
SELECT
    coleccion, variable, list_position(variables, variable) AS position,
    CASE
        WHEN variable IN ('paciente_id', 'tipo_seguro', 'zona', 'estado_civil') THEN 'text'
        WHEN variable IN ('actividad_fisica', 'nivel_educativo', 'nivel_ingresos') THEN 'ordinal'
        WHEN variable IN ('num_ingresos', 'dias_hospital', 'edad', 'num_hijos') THEN 'int'
        WHEN variable IN ('coste_total', 'coste_farmaco') THEN 'cost'
        WHEN coleccion = 'bioquimicos' OR variable = 'distancia_hospital_km' THEN 'double'
        ELSE 'flag'
    END AS kind,
    CASE variable
        WHEN 'actividad_fisica' THEN ['Baja', 'Moderada', 'Alta']
        WHEN 'nivel_educativo' THEN ['Sin estudios', 'Primaria', 'Secundaria', 'Universitario']
        WHEN 'nivel_ingresos' THEN ['Muy bajo', 'Bajo', 'Medio', 'Alto']
    END AS levels
FROM (
    SELECT *, unnest(variables) AS variable
    FROM (VALUES
        ('bioquimicos', ['paciente_id', 'glucosa', 'colesterol', 'trigliceridos', 'hemoglobina', 'leucocitos',
            'plaquetas', 'creatinina']),
        ('clinicos', ['paciente_id', 'diabetes', 'hipertension', 'obesidad', 'cancer', 'enfermedad_cardiaca',
            'asma', 'epoc']),
        ('geneticos', ['paciente_id', 'mut_brca1', 'mut_tp53', 'mut_egfr', 'mut_kras', 'mut_pik3ca', 'mut_alk',
            'mut_braf']),
        ('economicos', ['paciente_id', 'tipo_seguro', 'coste_total', 'coste_farmaco', 'num_ingresos',
            'dias_hospital']),
        ('generales', ['paciente_id', 'fumador', 'alcohol', 'actividad_fisica', 'vive']),
        ('sociodemograficos', ['paciente_id', 'edad', 'nivel_educativo', 'nivel_ingresos', 'zona', 'estado_civil',
            'num_hijos', 'distancia_hospital_km'])
    ) AS collections (coleccion, variables)
)
