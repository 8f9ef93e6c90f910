-- uses: train_indicators
SELECT paciente_id, variable, split, indicator, slot
FROM cohort_levels JOIN stratified_split USING (paciente_id) LEFT JOIN train_indicators USING (variable, level)
WHERE variable IN ('zona', 'estado_civil', 'tipo_seguro')
