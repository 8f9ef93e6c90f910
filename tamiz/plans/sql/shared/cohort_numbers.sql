-- uses: build_cohort
UNPIVOT (
    SELECT paciente_id, cancer AS label, COLUMNS(* EXCLUDE (
        paciente_id, actividad_fisica, nivel_educativo, nivel_ingresos, zona, estado_civil, tipo_seguro))::DOUBLE
    FROM build_cohort
) ON COLUMNS(* EXCLUDE (paciente_id, label)) INTO NAME variable VALUE x
