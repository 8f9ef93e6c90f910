-- uses: build_cohort
SELECT paciente_id, cancer AS label, variable, level
FROM build_cohort
UNPIVOT (level FOR variable IN (actividad_fisica, nivel_educativo, nivel_ingresos, zona, estado_civil, tipo_seguro))
